-- What each paid campaign pays for a client not seen before, and those clients' leads since.
-- DuckDB dialect; input tables are views named after the tables.
WITH sessions AS (
  SELECT client_id, date, channel, campaign, COALESCE(list_sum([c.lead_count FOR c IN category]), 0) AS leads FROM visits
  WHERE date BETWEEN DATE '2026-01-01' AND DATE '2026-08-22' AND client_id IS NOT NULL AND is_bot IS NOT TRUE
),
clients AS (SELECT client_id, MIN(date) AS first_day, MAX(date) AS last_day, SUM(leads) AS leads FROM sessions GROUP BY client_id),
won AS (
  SELECT DISTINCT c.*, s.campaign FROM clients c JOIN sessions s ON s.client_id = c.client_id AND s.date = c.first_day
  WHERE s.channel IN ('Paid Search', 'Display')
),
totals AS (
  SELECT date_trunc('month', first_day)::DATE AS month, campaign, COUNT(*) AS new_clients,
         COUNT(*) FILTER (last_day > first_day) AS returned_clients, CAST(SUM(leads) AS BIGINT) AS total_lead
  FROM won GROUP BY ALL
),
paid AS (
  SELECT date_trunc('month', date)::DATE AS month, campaign, CAST(round_even(SUM(spend), 0) AS BIGINT) AS spend FROM spend_daily
  WHERE date BETWEEN DATE '2026-01-01' AND DATE '2026-08-22' GROUP BY ALL HAVING SUM(spend) > 0
)
SELECT t.*, p.spend, p.spend::DOUBLE / new_clients AS cost_per_client, p.spend::DOUBLE / NULLIF(total_lead, 0) AS cpl
FROM totals t LEFT JOIN paid p ON p.month = t.month AND p.campaign = t.campaign
