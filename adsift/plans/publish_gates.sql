-- Row counts of each publishable result as of 2026-08-22 against its minimum.
-- DuckDB dialect; input tables are views named after the tables.
WITH tr AS (
  SELECT s.date, s.client_id, s.channel, s.campaign, d.vertical, s.adview_count, s.lead_count
  FROM (
    SELECT v.date, v.client_id, v.channel, v.campaign,
           t.c.category_id AS category_id, t.c.adview_count AS adview_count, t.c.lead_count AS lead_count
    FROM visits v, (SELECT unnest(v.category) AS c) t
    WHERE v.date BETWEEN DATE '2026-07-23' AND DATE '2026-08-22'
      AND v.channel IN ('Paid Search', 'Display')
      AND v.is_bot IS NOT TRUE
  ) s
  JOIN category_dim d
    ON d.category = TRY_CAST(NULLIF(regexp_extract(s.category_id, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT)
  WHERE d.vertical IS NOT NULL
),
tm AS (
  SELECT s.date, s.client_id, s.channel, s.campaign, d.vertical, s.adview_count, s.lead_count
  FROM (
    SELECT v.date, v.client_id, v.channel, v.campaign,
           t.c.category_id AS category_id, t.c.adview_count AS adview_count, t.c.lead_count AS lead_count
    FROM visits v, (SELECT unnest(v.category) AS c) t
    WHERE v.date BETWEEN DATE '2026-08-01' AND DATE '2026-08-22'
      AND v.channel IN ('Paid Search', 'Display')
      AND v.is_bot IS NOT TRUE
  ) s
  JOIN category_dim d
    ON d.category = TRY_CAST(NULLIF(regexp_extract(s.category_id, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT)
  WHERE d.vertical IS NOT NULL
),
td AS (
  SELECT s.date, s.client_id, s.channel, s.campaign, d.vertical, s.adview_count, s.lead_count
  FROM (
    SELECT v.date, v.client_id, v.channel, v.campaign,
           t.c.category_id AS category_id, t.c.adview_count AS adview_count, t.c.lead_count AS lead_count
    FROM visits v, (SELECT unnest(v.category) AS c) t
    WHERE v.date BETWEEN DATE '2026-01-01' AND DATE '2026-08-22'
      AND v.channel IN ('Paid Search', 'Display')
      AND v.is_bot IS NOT TRUE
  ) s
  JOIN category_dim d
    ON d.category = TRY_CAST(NULLIF(regexp_extract(s.category_id, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT)
  WHERE d.vertical IS NOT NULL
),
counts AS (
  SELECT 'rolling_funnel' AS result, COUNT(*) AS row_count, 4 AS minimum FROM (SELECT DISTINCT vertical, channel FROM tr)
  UNION ALL
  SELECT 'rolling_campaigns', COUNT(*), 50 FROM (
    SELECT vertical, channel, campaign FROM tr GROUP BY ALL HAVING COUNT(DISTINCT client_id) >= 100)
  UNION ALL
  SELECT 'rolling_spend', COUNT(*), 20 FROM (
    SELECT campaign FROM spend_daily WHERE date BETWEEN DATE '2026-07-23' AND DATE '2026-08-22'
    GROUP BY campaign HAVING SUM(spend) > 0)
  UNION ALL
  SELECT 'monthly_funnel', COUNT(*), 4 FROM (SELECT DISTINCT vertical, channel FROM tm)
  UNION ALL
  SELECT 'monthly_campaigns', COUNT(*), 10 FROM (
    SELECT vertical, channel, campaign FROM tm GROUP BY ALL HAVING COUNT(DISTINCT client_id) >= 100)
  UNION ALL
  SELECT 'segments', COUNT(*), 10 FROM segment_effectiveness
  WHERE week_ending = (SELECT MAX(week_ending) FROM segment_effectiveness)
  UNION ALL
  SELECT 'daily_funnel', COUNT(*), 1 FROM (SELECT DISTINCT date, vertical, channel FROM td)
)
SELECT result, CAST(row_count AS BIGINT) AS row_count, CAST(minimum AS BIGINT) AS minimum,
       CASE WHEN row_count >= minimum THEN 'pass' ELSE 'fail' END AS status
FROM counts
