-- Per day: session rows kept, dropped as copies and set aside as conflicting, and the leads before and after.
-- DuckDB dialect; input tables are views named after the tables.
WITH numbered AS (
  SELECT date, COALESCE(list_sum([c.lead_count FOR c IN category]), 0) AS leads,
         row_number() OVER session AS place,
         COUNT(DISTINCT CAST(v AS VARCHAR)) OVER (PARTITION BY client_id, visit_id, date) AS variants
  FROM visits v WINDOW session AS (PARTITION BY client_id, visit_id, date ORDER BY CAST(v AS VARCHAR))
)
SELECT date, COUNT(*) AS rows_in, COUNT(*) FILTER (variants = 1 AND place = 1) AS rows_clean,
       COUNT(*) FILTER (variants = 1 AND place > 1) AS rows_dropped, COUNT(*) FILTER (variants > 1) AS rows_quarantined,
       CAST(SUM(leads) AS BIGINT) AS leads_in,
       CAST(COALESCE(SUM(leads) FILTER (variants = 1 AND place = 1), 0) AS BIGINT) AS leads_clean
FROM numbered GROUP BY date
