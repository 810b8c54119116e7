-- Session keys on two or more visits rows: copies and distinct variants.
-- DuckDB dialect; input tables are views named after the tables.
SELECT client_id, visit_id, date, CAST(COUNT(*) AS BIGINT) AS copies,
       CAST(COUNT(DISTINCT (channel, campaign, is_bot, category)) AS BIGINT) AS variants
FROM visits GROUP BY client_id, visit_id, date HAVING COUNT(*) >= 2
