-- Goals rows for CR and CPL that the business plan does not support.
-- DuckDB dialect; input tables are views named after the tables.
WITH monthly AS (
  SELECT vertical, strftime(month, '%Y-%m') AS period, dau_w_lead::DOUBLE / NULLIF(dau, 0) AS cr, cpl::DOUBLE AS cpl
  FROM business_plan
),
periods AS (
  SELECT vertical, CAST(year(month) AS VARCHAR) || CASE WHEN month(month) <= 6 THEN '-H1' ELSE '-H2' END AS period,
         SUM(dau_w_lead)::DOUBLE / NULLIF(SUM(dau), 0) AS cr, SUM(budget)::DOUBLE / NULLIF(SUM(leads), 0) AS cpl
  FROM business_plan GROUP BY ALL
  UNION ALL
  SELECT vertical, CAST(year(month) AS VARCHAR) AS period,
         SUM(dau_w_lead)::DOUBLE / NULLIF(SUM(dau), 0) AS cr, SUM(budget)::DOUBLE / NULLIF(SUM(leads), 0) AS cpl
  FROM business_plan GROUP BY ALL
),
all_periods AS (SELECT * FROM monthly UNION ALL SELECT * FROM periods),
plan AS (
  SELECT vertical, period, 'cr' AS metric, cr AS goal FROM all_periods
  UNION ALL
  SELECT vertical, period, 'cpl' AS metric, cpl AS goal FROM all_periods
),
plan_once AS (SELECT DISTINCT vertical, period, metric, goal AS plan_goal FROM plan)
SELECT g.vertical, g.period, g.metric, g.goal, p.plan_goal
FROM goals g LEFT JOIN plan_once p ON p.vertical = g.vertical AND p.period = g.period AND p.metric = g.metric
WHERE g.metric IN ('cr', 'cpl') AND g.goal IS NOT NULL
  AND (p.plan_goal IS NULL OR abs(g.goal - p.plan_goal) > 0.0001 * abs(p.plan_goal))
