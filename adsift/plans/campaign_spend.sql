-- Platform leads and net spend per campaign over the rolling window, positive net spend only.
-- DuckDB dialect; input tables are views named after the tables.
WITH spend AS (
  SELECT campaign, CAST(COALESCE(SUM(lead_daily), 0) AS BIGINT) AS lead,
         CAST(round_even(SUM(spend), 0) AS BIGINT) AS spend
  FROM spend_daily
  WHERE date BETWEEN DATE '2026-07-23' AND DATE '2026-08-22'
  GROUP BY campaign
  HAVING SUM(spend) > 0
)
SELECT campaign, lead, spend FROM spend
