-- A cause code for every red campaign and vertical.
-- DuckDB dialect; input tables are views named after the tables.
WITH touches AS (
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
campaign_rows AS (
  SELECT vertical, channel, campaign, COUNT(DISTINCT client_id) AS dau,
         COUNT(DISTINCT CASE WHEN adview_count > 0 THEN client_id END) AS dau_w_adview,
         COUNT(DISTINCT CASE WHEN lead_count > 0 THEN client_id END) AS dau_w_lead,
         COALESCE(SUM(lead_count), 0) AS total_lead
  FROM touches WHERE vertical IN ('pty', 'veh', 'gds', 'jobs')
  GROUP BY vertical, channel, campaign
  HAVING COUNT(DISTINCT client_id) >= 100
),
spend AS (
  SELECT campaign, CAST(COALESCE(SUM(lead_daily), 0) AS BIGINT) AS lead,
         CAST(round_even(SUM(spend), 0) AS BIGINT) AS spend
  FROM spend_daily
  WHERE date BETWEEN DATE '2026-07-23' AND DATE '2026-08-22'
  GROUP BY campaign
  HAVING SUM(spend) > 0
),
detail AS (
  SELECT c.vertical, c.channel, c.campaign, c.dau, c.dau_w_lead, c.total_lead,
         c.dau_w_lead::DOUBLE / NULLIF(c.dau, 0) AS cr,
         s.spend, s.lead AS spend_leads,
         s.spend::DOUBLE / NULLIF(c.total_lead, 0) AS cpl,
         s.spend::DOUBLE / NULLIF(s.lead, 0) AS cpl_platform
  FROM campaign_rows c LEFT JOIN spend s ON s.campaign = c.campaign
),
grid AS (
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
),
month_goals AS (
  SELECT vertical, MAX(CASE WHEN metric = 'cr' THEN goal END) AS goal_cr,
         MAX(CASE WHEN metric = 'cpl' THEN goal END) AS goal_cpl
  FROM resolved WHERE month = DATE '2026-08-01' GROUP BY vertical
),
status AS (
  SELECT d.vertical, d.channel, d.campaign, d.cr, d.cpl, g.goal_cr, g.goal_cpl,
    CASE WHEN d.cr IS NULL OR g.goal_cr IS NULL THEN NULL
         WHEN d.cr >= g.goal_cr THEN 'green' WHEN d.cr >= 0.8 * g.goal_cr THEN 'yellow' ELSE 'red' END AS cr_status,
    CASE WHEN d.cpl IS NULL OR g.goal_cpl IS NULL THEN NULL
         WHEN d.cpl <= g.goal_cpl THEN 'green' WHEN d.cpl <= 1.2 * g.goal_cpl THEN 'yellow' ELSE 'red' END AS cpl_status
  FROM detail d LEFT JOIN month_goals g ON g.vertical = d.vertical
),
rated AS (
  SELECT *, COALESCE(cr_status = 'red' OR cpl_status = 'red', false) AS red FROM status
),
mtouches AS (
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
mc AS (
  SELECT date_trunc('month', date)::DATE AS month, vertical, channel, campaign, COUNT(DISTINCT client_id) AS dau,
         COUNT(DISTINCT CASE WHEN adview_count > 0 THEN client_id END) AS dau_w_adview,
         COUNT(DISTINCT CASE WHEN lead_count > 0 THEN client_id END) AS dau_w_lead,
         COALESCE(SUM(lead_count), 0) AS total_lead
  FROM mtouches WHERE vertical IN ('pty', 'veh', 'gds', 'jobs')
  GROUP BY ALL
  HAVING COUNT(DISTINCT client_id) >= 100
),
ms AS (
  SELECT date_trunc('month', date)::DATE AS month, campaign,
         CAST(COALESCE(SUM(lead_daily), 0) AS BIGINT) AS lead, CAST(round_even(SUM(spend), 0) AS BIGINT) AS spend
  FROM spend_daily WHERE date BETWEEN DATE '2026-01-01' AND DATE '2026-08-22'
  GROUP BY ALL HAVING SUM(spend) > 0
),
per_month AS (
  SELECT month, campaign, vertical, SUM(dau) AS dau, SUM(dau_w_lead) AS dwl, SUM(total_lead) AS tl
  FROM mc GROUP BY ALL
),
valued AS (
  SELECT p.month, p.campaign, p.vertical, p.dwl::DOUBLE / NULLIF(p.dau, 0) AS cr,
         s.spend::DOUBLE / NULLIF(p.tl, 0) AS cpl
  FROM per_month p LEFT JOIN ms s ON s.month = p.month AND s.campaign IS NOT DISTINCT FROM p.campaign
),
changes AS (
  SELECT c.*, c.cr / NULLIF(p.cr, 0) - 1 AS cr_change, c.cpl / NULLIF(p.cpl, 0) - 1 AS cpl_change
  FROM valued c LEFT JOIN valued p
    ON p.campaign IS NOT DISTINCT FROM c.campaign AND p.vertical = c.vertical
   AND p.month = (c.month - INTERVAL 1 MONTH)::DATE
),
swing AS (
  SELECT month, campaign, vertical, cr, cpl, cr_change, cpl_change,
    CASE WHEN cr_change IS NULL THEN NULL WHEN cr_change <= -0.15 THEN 'worse' WHEN cr_change >= 0.15 THEN 'better' ELSE 'flat' END AS cr_swing,
    CASE WHEN cpl_change IS NULL THEN NULL WHEN cpl_change >= 0.15 THEN 'worse' WHEN cpl_change <= -0.15 THEN 'better' ELSE 'flat' END AS cpl_swing
  FROM changes
),
red_pairs AS (SELECT DISTINCT campaign, vertical FROM rated WHERE red),
diagnosis AS (
  SELECT r.campaign, r.vertical,
    CASE WHEN s.vertical IS NULL OR (s.cr_swing IS NULL AND s.cpl_swing IS NULL) THEN 'insufficient_history'
         WHEN s.cr_swing = 'worse' AND s.cpl_swing = 'worse' THEN 'both_worse'
         WHEN s.cr_swing = 'worse' THEN 'cr_worse'
         WHEN s.cpl_swing = 'worse' THEN 'cpl_worse'
         WHEN s.cr_swing = 'better' OR s.cpl_swing = 'better' THEN 'improving_below_goal'
         ELSE 'persistent_below_goal' END AS cause,
    true AS inferred
  FROM red_pairs r LEFT JOIN swing s
    ON s.campaign IS NOT DISTINCT FROM r.campaign AND s.vertical = r.vertical AND s.month = DATE '2026-08-01'
)
SELECT campaign, vertical, cause, inferred FROM diagnosis
