-- Rolling audience, leads and cost of each landing page over the campaigns that lead to it.
-- DuckDB dialect; input tables are views named after the tables.
WITH pages AS (
  SELECT DISTINCT url, vertical, campaign FROM landing_pages
  WHERE url IS NOT NULL AND vertical IN ('pty', 'veh', 'gds', 'jobs')
),
seen AS (
  SELECT client_id, campaign, unnest(category, recursive := true) FROM visits
  WHERE date BETWEEN DATE '2026-07-23' AND DATE '2026-08-22' AND channel IN ('Paid Search', 'Display') AND is_bot IS NOT TRUE
),
reached AS (
  SELECT p.url, p.vertical, s.client_id, s.lead_count
  FROM pages p JOIN seen s USING (campaign)
  JOIN category_dim d ON d.vertical = p.vertical AND CAST(d.category AS VARCHAR) = ltrim(trim(s.category_id), '0')
),
traffic AS (
  SELECT url, vertical, COUNT(DISTINCT client_id) AS dau,
         COUNT(DISTINCT client_id) FILTER (lead_count > 0) AS dau_w_lead, COALESCE(SUM(lead_count), 0) AS total_lead
  FROM reached GROUP BY ALL
),
paid AS (
  SELECT campaign, round_even(SUM(spend), 0) AS spend FROM spend_daily
  WHERE date BETWEEN DATE '2026-07-23' AND DATE '2026-08-22' GROUP BY campaign HAVING SUM(spend) > 0
),
costs AS (SELECT url, vertical, COUNT(*) AS campaigns, SUM(spend) AS spend FROM pages LEFT JOIN paid USING (campaign) GROUP BY ALL)
SELECT url, vertical, campaigns, COALESCE(dau, 0) AS dau, COALESCE(dau_w_lead, 0) AS dau_w_lead,
       CAST(COALESCE(total_lead, 0) AS BIGINT) AS total_lead, dau_w_lead::DOUBLE / NULLIF(dau, 0) AS cr,
       CAST(spend AS BIGINT) AS spend, spend::DOUBLE / NULLIF(total_lead, 0) AS cpl
FROM costs LEFT JOIN traffic USING (url, vertical)
