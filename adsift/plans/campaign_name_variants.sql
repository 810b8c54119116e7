-- Campaign names that differ only in case or surrounding white space.
-- DuckDB dialect; input tables are views named after the tables.
WITH n AS (
  SELECT campaign AS name FROM visits WHERE channel IN ('Paid Search', 'Display') AND campaign IS NOT NULL
  UNION SELECT campaign FROM spend_daily WHERE campaign IS NOT NULL
)
SELECT lower(regexp_replace(name, '^\s+|\s+$', '', 'g')) AS normalized, list_sort(list(name)) AS variants,
       CAST(COUNT(*) AS BIGINT) AS variant_count
FROM n GROUP BY 1 HAVING COUNT(*) >= 2
