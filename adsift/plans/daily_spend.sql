-- Platform leads and net spend per day and campaign, 2026-01-01 .. 2026-08-22, positive days only.
-- DuckDB dialect; input tables are views named after the tables.
SELECT date, campaign, CAST(COALESCE(SUM(lead_daily), 0) AS BIGINT) AS lead,
       CAST(round_even(SUM(spend), 0) AS BIGINT) AS spend
FROM spend_daily
WHERE date BETWEEN DATE '2026-01-01' AND DATE '2026-08-22'
GROUP BY date, campaign
HAVING SUM(spend) > 0
