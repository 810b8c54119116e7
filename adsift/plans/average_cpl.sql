-- Average CPL per audited vertical over campaigns with dau of at least 100 and spend.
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
)
SELECT * FROM avg_cpl
