-- Goal in force per vertical, month of 2026 and metric.
-- DuckDB dialect; input tables are views named after the tables.
WITH grid AS (
  SELECT v.vertical, m.m, x.metric
  FROM (VALUES ('pty'), ('veh'), ('gds'), ('jobs')) AS v(vertical),
       range(1, 13) AS m(m),
       (VALUES ('cr'), ('cpl'), ('cost_per_dau'), ('cost_per_dwl'), ('cost_per_mau'), ('cost_per_mau_w_lead')) AS x(metric)
),
valid AS (
  SELECT vertical, period, metric, MAX(goal) AS goal FROM goals WHERE goal IS NOT NULL GROUP BY ALL
),
pref AS (
  SELECT *,
    CASE WHEN m <= 6 AND metric IN ('cr', 'cpl') THEN '2026-' || lpad(CAST(m AS VARCHAR), 2, '0')
         WHEN m <= 6 THEN '2026' ELSE '2026-H2' END AS period,
    CASE WHEN m <= 6 AND metric IN ('cr', 'cpl') THEN 'month'
         WHEN m <= 6 THEN 'annual' ELSE 'h2' END AS psource
  FROM grid
),
resolved AS (
  SELECT p.vertical, make_date(2026, CAST(p.m AS INTEGER), 1) AS month, p.metric,
         COALESCE(a.goal, b.goal) AS goal,
         CASE WHEN a.goal IS NOT NULL THEN p.psource WHEN b.goal IS NOT NULL THEN 'annual' END AS source
  FROM pref p
  LEFT JOIN valid a ON a.vertical = p.vertical AND a.period = p.period AND a.metric = p.metric
  LEFT JOIN valid b ON b.vertical = p.vertical AND b.period = '2026' AND b.metric = p.metric
)
SELECT vertical, month, metric, goal, source FROM resolved
