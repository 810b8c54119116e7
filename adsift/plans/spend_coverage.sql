-- Share of rolling paid traffic and leads from campaigns with platform spend, per vertical.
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
rows AS (
  SELECT vertical, channel, campaign, COUNT(DISTINCT client_id) AS dau, COALESCE(SUM(lead_count), 0) AS total_lead
  FROM touches WHERE vertical IN ('pty', 'veh', 'gds', 'jobs') GROUP BY ALL
),
spend AS (
  SELECT campaign, CAST(COALESCE(SUM(lead_daily), 0) AS BIGINT) AS lead,
         CAST(round_even(SUM(spend), 0) AS BIGINT) AS spend
  FROM spend_daily
  WHERE date BETWEEN DATE '2026-07-23' AND DATE '2026-08-22'
  GROUP BY campaign
  HAVING SUM(spend) > 0
),
marked AS (SELECT r.*, s.campaign IS NOT NULL AS spent FROM rows r LEFT JOIN spend s ON s.campaign = r.campaign),
agg AS (
  SELECT vertical, COUNT(*) AS campaign_rows, COUNT(*) FILTER (WHERE spent) AS campaign_rows_with_spend,
         SUM(dau) AS dau, SUM(CASE WHEN spent THEN dau ELSE 0 END) AS dau_with_spend,
         SUM(total_lead) AS total_lead, SUM(CASE WHEN spent THEN total_lead ELSE 0 END) AS total_lead_with_spend
  FROM marked GROUP BY vertical
)
SELECT g.vertical,
       CAST(COALESCE(a.campaign_rows, 0) AS BIGINT) AS campaign_rows,
       CAST(COALESCE(a.campaign_rows_with_spend, 0) AS BIGINT) AS campaign_rows_with_spend,
       CAST(COALESCE(a.dau, 0) AS BIGINT) AS dau,
       CAST(COALESCE(a.dau_with_spend, 0) AS BIGINT) AS dau_with_spend,
       CAST(COALESCE(a.total_lead, 0) AS BIGINT) AS total_lead,
       CAST(COALESCE(a.total_lead_with_spend, 0) AS BIGINT) AS total_lead_with_spend,
       a.total_lead_with_spend::DOUBLE / NULLIF(a.total_lead, 0) AS lead_coverage
FROM (VALUES ('pty'), ('veh'), ('gds'), ('jobs')) AS g(vertical) LEFT JOIN agg a USING (vertical)
