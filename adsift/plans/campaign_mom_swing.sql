-- Month-over-month change of CR and CPL per campaign and vertical.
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
)
SELECT * FROM swing
