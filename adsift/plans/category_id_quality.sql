-- Session category texts that map to no vertical, with the touches and leads lost.
-- DuckDB dialect; input tables are views named after the tables.
WITH t AS (
  SELECT c.category_id AS category_id, c.lead_count AS lead_count
  FROM visits v, (SELECT unnest(v.category) AS c) u(c)
),
per_text AS (
  SELECT category_id, COUNT(*) AS touches, COALESCE(SUM(lead_count), 0) AS total_lead FROM t GROUP BY category_id
),
dim AS (SELECT category, bool_or(vertical IS NOT NULL) AS has_vertical FROM category_dim GROUP BY category),
classified AS (
  SELECT p.*, regexp_matches(p.category_id, '^\s*[+-]?[0-9]+\s*$') AS is_int, d.category AS found, d.has_vertical
  FROM per_text p
  LEFT JOIN dim d ON d.category = TRY_CAST(NULLIF(regexp_extract(p.category_id, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT)
)
SELECT category_id, CAST(touches AS BIGINT) AS touches, CAST(total_lead AS BIGINT) AS total_lead,
  CASE WHEN category_id IS NULL THEN 'missing' WHEN NOT is_int THEN 'not_integer'
       WHEN found IS NULL THEN 'unknown_category' ELSE 'no_vertical' END AS reason
FROM classified WHERE category_id IS NULL OR NOT is_int OR found IS NULL OR NOT has_vertical
