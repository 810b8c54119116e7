-- Latest loaded date of each fact source on or before 2026-08-22, and its lag.
-- DuckDB dialect; input tables are views named after the tables.
WITH s AS (
  SELECT 'visits' AS source, date FROM visits UNION ALL
  SELECT 'leads', date FROM leads UNION ALL
  SELECT 'spend_daily', date FROM spend_daily
),
latest AS (SELECT source, MAX(date) AS latest_date FROM s WHERE date <= DATE '2026-08-22' GROUP BY source)
SELECT l.source, l.latest_date, CAST((SELECT COUNT(*) FROM s WHERE s.source = l.source AND s.date = l.latest_date) AS BIGINT) AS latest_rows,
       CAST(DATE '2026-08-22' - l.latest_date AS INTEGER) AS lag_days
FROM latest l
