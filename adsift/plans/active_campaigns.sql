-- Rolling campaign rows minus app-install names and minority-vertical rows.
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
cv AS (SELECT campaign, vertical, SUM(dau) AS dau FROM campaign_rows GROUP BY ALL),
sh AS (SELECT campaign, vertical, dau::DOUBLE / NULLIF(SUM(dau) OVER (PARTITION BY campaign), 0) AS share FROM cv)
SELECT c.vertical, c.channel, c.campaign, CAST(c.dau AS BIGINT) AS dau, CAST(c.dau_w_adview AS BIGINT) AS dau_w_adview,
       CAST(c.dau_w_lead AS BIGINT) AS dau_w_lead, CAST(c.total_lead AS BIGINT) AS total_lead
FROM campaign_rows c
LEFT JOIN sh ON sh.campaign IS NOT DISTINCT FROM c.campaign AND sh.vertical = c.vertical
WHERE NOT COALESCE(lower(c.campaign) LIKE '%install%', false)
  AND NOT COALESCE(sh.share < 0.5, false)
