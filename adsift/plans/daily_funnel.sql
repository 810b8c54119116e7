-- Paid funnel per day, vertical and channel for 2026-01-01 .. 2026-08-22, days with audited touches only.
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
agg AS (
  SELECT date, vertical, channel, COUNT(DISTINCT client_id) AS dau,
         COUNT(DISTINCT CASE WHEN adview_count > 0 THEN client_id END) AS dau_w_adview,
         COUNT(DISTINCT CASE WHEN lead_count > 0 THEN client_id END) AS dau_w_lead,
         COALESCE(SUM(lead_count), 0) AS total_lead
  FROM touches WHERE vertical IN ('pty', 'veh', 'gds', 'jobs') GROUP BY ALL
),
days AS (SELECT DISTINCT date FROM agg)
SELECT d.date, c.vertical, c.channel, CAST(COALESCE(a.dau, 0) AS BIGINT) AS dau,
       CAST(COALESCE(a.dau_w_adview, 0) AS BIGINT) AS dau_w_adview,
       CAST(COALESCE(a.dau_w_lead, 0) AS BIGINT) AS dau_w_lead,
       CAST(COALESCE(a.total_lead, 0) AS BIGINT) AS total_lead
FROM days d CROSS JOIN cells c
LEFT JOIN agg a ON a.date = d.date AND a.vertical = c.vertical AND a.channel = c.channel
