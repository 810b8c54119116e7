-- Traffic leads against platform leads and spend per campaign name, rolling window.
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
traffic AS (
  SELECT campaign, CAST(COALESCE(SUM(lead_count), 0) AS BIGINT) AS traffic_leads, true AS in_traffic
  FROM touches WHERE vertical IN ('pty', 'veh', 'gds', 'jobs') GROUP BY campaign
),
platform AS (
  SELECT campaign, CAST(SUM(COALESCE(lead_daily, 0)) AS BIGINT) AS spend_leads,
         CAST(round_even(SUM(COALESCE(spend, 0)), 0) AS BIGINT) AS spend, true AS in_spend
  FROM spend_daily WHERE date BETWEEN DATE '2026-07-23' AND DATE '2026-08-22' GROUP BY campaign
)
SELECT COALESCE(t.campaign, p.campaign) AS campaign, t.traffic_leads, p.spend_leads, p.spend,
       CASE WHEN t.in_traffic AND p.in_spend THEN 'both' WHEN t.in_traffic THEN 'traffic_only' ELSE 'spend_only' END AS status
FROM traffic t FULL JOIN platform p ON t.campaign IS NOT DISTINCT FROM p.campaign
