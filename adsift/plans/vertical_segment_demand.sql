-- Weekly listings, leads and paid leads per vertical, category and region for vehicles, goods and jobs.
-- DuckDB dialect; input tables are views named after the tables.
WITH weeks AS (SELECT CAST(w AS DATE) AS week_ending FROM range(DATE '2026-01-04', DATE '2026-08-23', INTERVAL 7 DAY) AS r(w)),
listed AS (
  SELECT a.ad_id, d.vertical, a.category, CAST(a.first_approved_time AS DATE) AS approved,
         CASE a.city_name WHEN 'Tp Hồ Chí Minh' THEN 'HCM' WHEN 'Bình Dương' THEN 'BD' WHEN 'Hà Nội' THEN 'HN'
                          WHEN 'Đà Nẵng' THEN 'DN' ELSE 'other' END AS region
  FROM ads a JOIN (SELECT DISTINCT category, vertical FROM category_dim WHERE vertical IN ('veh', 'gds', 'jobs')) d USING (category)
),
supply AS (
  SELECT week_ending, vertical, category, region, COUNT(*) AS distinct_ads FROM weeks JOIN listed ON approved <= week_ending GROUP BY ALL
),
events AS (
  SELECT l.*, (SELECT COUNT(*) FROM visits v WHERE v.client_id = l.client_id AND v.visit_id = l.visit_id AND v.date = l.date
               AND v.channel IN ('Paid Search', 'Display') AND v.is_bot IS NOT TRUE) AS paid
  FROM leads l
),
demand AS (
  SELECT week_ending, vertical, a.category, region, COUNT(*) AS total_leads, COUNT(DISTINCT client_id) AS clients, SUM(paid) AS paid
  FROM weeks JOIN events e ON e.date BETWEEN week_ending - 6 AND week_ending
  JOIN listed a ON a.ad_id = e.ad_id AND approved <= week_ending GROUP BY ALL
),
joined AS (
  SELECT s.*, COALESCE(total_leads, 0) AS total_leads, COALESCE(clients, 0) AS dau_w_lead, CAST(COALESCE(paid, 0) AS BIGINT) AS digital_leads
  FROM supply s LEFT JOIN demand USING (week_ending, vertical, category, region)
)
SELECT *, digital_leads::DOUBLE / NULLIF(total_leads, 0) AS digital_pct,
       distinct_ads * (SUM(total_leads) OVER market)::DOUBLE / SUM(distinct_ads) OVER market AS total_lead_need
FROM joined WINDOW market AS (PARTITION BY week_ending, vertical)
