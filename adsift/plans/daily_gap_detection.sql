-- Days 2026-01-01 .. 2026-08-21 with no sessions or no audited paid touches.
-- DuckDB dialect; input tables are views named after the tables.
WITH touches AS (
  SELECT s.date, s.client_id, s.channel, s.campaign, d.vertical, s.adview_count, s.lead_count
  FROM (
    SELECT v.date, v.client_id, v.channel, v.campaign,
           t.c.category_id AS category_id, t.c.adview_count AS adview_count, t.c.lead_count AS lead_count
    FROM visits v, (SELECT unnest(v.category) AS c) t
    WHERE v.date BETWEEN DATE '2026-01-01' AND DATE '2026-08-21'
      AND v.channel IN ('Paid Search', 'Display')
      AND v.is_bot IS NOT TRUE
  ) s
  JOIN category_dim d
    ON d.category = TRY_CAST(NULLIF(regexp_extract(s.category_id, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT)
  WHERE d.vertical IS NOT NULL
),
days AS (SELECT CAST(d AS DATE) AS date FROM range(DATE '2026-01-01', DATE '2026-08-22', INTERVAL 1 DAY) AS r(d))
SELECT d.date, CASE WHEN NOT EXISTS (SELECT 1 FROM visits v WHERE v.date = d.date) THEN 'no_visits' ELSE 'no_paid_touches' END AS reason
FROM days d
WHERE NOT EXISTS (SELECT 1 FROM touches t WHERE t.date = d.date AND t.vertical IN ('pty', 'veh', 'gds', 'jobs'))
