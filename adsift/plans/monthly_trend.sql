-- CR and CPL per vertical and month, spend given to each campaign's main vertical.
-- DuckDB dialect; input tables are views named after the tables.
WITH touches AS (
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
cells AS (
  SELECT vertical, channel
  FROM (VALUES ('pty'), ('veh'), ('gds'), ('jobs')) AS v(vertical),
       (VALUES ('Display'), ('Paid Search')) AS c(channel)
),
mc AS (
  SELECT date_trunc('month', date)::DATE AS month, vertical, channel, campaign, COUNT(DISTINCT client_id) AS dau,
         COUNT(DISTINCT CASE WHEN adview_count > 0 THEN client_id END) AS dau_w_adview,
         COUNT(DISTINCT CASE WHEN lead_count > 0 THEN client_id END) AS dau_w_lead,
         COALESCE(SUM(lead_count), 0) AS total_lead
  FROM touches WHERE vertical IN ('pty', 'veh', 'gds', 'jobs')
  GROUP BY ALL
  HAVING COUNT(DISTINCT client_id) >= 100
),
ms AS (
  SELECT date_trunc('month', date)::DATE AS month, campaign,
         CAST(COALESCE(SUM(lead_daily), 0) AS BIGINT) AS lead, CAST(round_even(SUM(spend), 0) AS BIGINT) AS spend
  FROM spend_daily WHERE date BETWEEN DATE '2026-01-01' AND DATE '2026-08-22'
  GROUP BY ALL HAVING SUM(spend) > 0
),
months AS (SELECT CAST(m AS DATE) AS month FROM range(DATE '2026-01-01', DATE '2026-09-01', INTERVAL 1 MONTH) AS r(m)),
agg AS (SELECT date_trunc('month', date)::DATE AS month, vertical, channel, COUNT(DISTINCT client_id) AS dau,
         COUNT(DISTINCT CASE WHEN adview_count > 0 THEN client_id END) AS dau_w_adview,
         COUNT(DISTINCT CASE WHEN lead_count > 0 THEN client_id END) AS dau_w_lead,
         COALESCE(SUM(lead_count), 0) AS total_lead FROM touches GROUP BY ALL),
mf AS (
  SELECT m.month, c.vertical, COALESCE(a.dau, 0) AS dau, COALESCE(a.dau_w_lead, 0) AS dwl, COALESCE(a.total_lead, 0) AS tl
  FROM months m CROSS JOIN cells c LEFT JOIN agg a ON a.month = m.month AND a.vertical = c.vertical AND a.channel = c.channel
),
cv AS (SELECT month, campaign, vertical, SUM(dau) AS dau FROM mc GROUP BY ALL),
owner AS (
  SELECT month, campaign, vertical FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY month, campaign ORDER BY dau DESC, vertical) AS rn FROM cv
  ) WHERE rn = 1
),
vs AS (
  SELECT o.month, o.vertical, SUM(s.spend) AS spend FROM ms s JOIN owner o ON o.month = s.month AND o.campaign IS NOT DISTINCT FROM s.campaign
  GROUP BY ALL
)
SELECT f.vertical, f.month, SUM(f.dwl)::DOUBLE / NULLIF(SUM(f.dau), 0) AS cr, CAST(SUM(f.tl) AS BIGINT) AS total_lead,
       CAST(MAX(v.spend) AS BIGINT) AS spend, MAX(v.spend)::DOUBLE / NULLIF(SUM(f.tl), 0) AS cpl,
       f.month = DATE '2026-08-01' AS is_partial
FROM mf f LEFT JOIN vs v ON v.month = f.month AND v.vertical = f.vertical
GROUP BY f.vertical, f.month
