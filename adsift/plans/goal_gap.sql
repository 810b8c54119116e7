-- Distance of each vertical's rolling CR and average CPL from the August 2026 goals.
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
cells AS (
  SELECT vertical, channel
  FROM (VALUES ('pty'), ('veh'), ('gds'), ('jobs')) AS v(vertical),
       (VALUES ('Display'), ('Paid Search')) AS c(channel)
),
funnel AS (
  SELECT c.vertical, c.channel, CAST(COALESCE(a.dau, 0) AS BIGINT) AS dau,        CAST(COALESCE(a.dau_w_adview, 0) AS BIGINT) AS dau_w_adview,        CAST(COALESCE(a.dau_w_lead, 0) AS BIGINT) AS dau_w_lead,        CAST(COALESCE(a.total_lead, 0) AS BIGINT) AS total_lead, a.dau IS NOT NULL AS has_touches
  FROM cells c LEFT JOIN (
    SELECT vertical, channel, COUNT(DISTINCT client_id) AS dau,
         COUNT(DISTINCT CASE WHEN adview_count > 0 THEN client_id END) AS dau_w_adview,
         COUNT(DISTINCT CASE WHEN lead_count > 0 THEN client_id END) AS dau_w_lead,
         COALESCE(SUM(lead_count), 0) AS total_lead FROM touches GROUP BY vertical, channel
  ) a USING (vertical, channel)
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
per_campaign AS (
  SELECT vertical, campaign, MAX(spend) AS spend, SUM(total_lead) AS total_lead
  FROM detail WHERE dau >= 100 AND spend IS NOT NULL
  GROUP BY vertical, campaign
),
avg_cpl AS (
  SELECT g.vertical,
         CAST(COUNT(p.vertical) AS BIGINT) AS campaigns,
         CAST(COALESCE(SUM(p.spend), 0) AS BIGINT) AS spend,
         CAST(COALESCE(SUM(p.total_lead), 0) AS BIGINT) AS total_lead,
         SUM(p.spend)::DOUBLE / NULLIF(SUM(p.total_lead), 0) AS avg_cpl
  FROM (VALUES ('pty'), ('veh'), ('gds'), ('jobs')) AS g(vertical)
  LEFT JOIN per_campaign p ON p.vertical = g.vertical
  GROUP BY g.vertical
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
cr AS (SELECT vertical, SUM(dau_w_lead)::DOUBLE / NULLIF(SUM(dau), 0) AS cr FROM funnel GROUP BY vertical)
SELECT c.vertical, c.cr, g.goal_cr, c.cr - g.goal_cr AS cr_gap, a.avg_cpl AS cpl, g.goal_cpl,
       a.avg_cpl / NULLIF(g.goal_cpl, 0) - 1 AS cpl_gap
FROM cr c LEFT JOIN avg_cpl a USING (vertical) LEFT JOIN month_goals g USING (vertical)
