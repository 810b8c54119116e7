-- Pairs of paid campaigns that reached the same clients in the rolling window.
-- DuckDB dialect; input tables are views named after the tables.
WITH reached AS (
  SELECT DISTINCT campaign, client_id FROM visits
  WHERE date BETWEEN DATE '2026-07-23' AND DATE '2026-08-22' AND channel IN ('Paid Search', 'Display') AND is_bot IS NOT TRUE
    AND campaign IS NOT NULL AND client_id IS NOT NULL
),
sizes AS (SELECT campaign, COUNT(*) AS clients FROM reached GROUP BY campaign),
pairs AS (
  SELECT a.campaign AS campaign_a, b.campaign AS campaign_b, COUNT(*) AS shared
  FROM reached a JOIN reached b ON a.client_id = b.client_id AND a.campaign < b.campaign GROUP BY ALL
)
SELECT campaign_a, campaign_b, x.clients AS clients_a, y.clients AS clients_b, shared,
       shared::DOUBLE / least(x.clients, y.clients) AS overlap
FROM pairs JOIN sizes x ON x.campaign = campaign_a JOIN sizes y ON y.campaign = campaign_b
