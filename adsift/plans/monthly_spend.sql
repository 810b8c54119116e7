-- Platform leads and net spend per month and campaign, positive net spend only.
-- DuckDB dialect; input tables are views named after the tables.
WITH ms AS (
  SELECT date_trunc('month', date)::DATE AS month, campaign,
         CAST(COALESCE(SUM(lead_daily), 0) AS BIGINT) AS lead, CAST(round_even(SUM(spend), 0) AS BIGINT) AS spend
  FROM spend_daily WHERE date BETWEEN DATE '2026-01-01' AND DATE '2026-08-22'
  GROUP BY ALL HAVING SUM(spend) > 0
)
SELECT month, campaign, lead, spend FROM ms
