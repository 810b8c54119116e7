-- Ad network of every paid (campaign, channel) pair in traffic.
-- DuckDB dialect; input tables are views named after the tables.
SELECT campaign, channel,
  CASE WHEN lower(campaign) LIKE '%\_gg\_%' ESCAPE '\' OR lower(campaign) LIKE '%pmax%' OR lower(campaign) LIKE '%dsa%'
         OR lower(campaign) LIKE '%demandgen%' OR lower(campaign) LIKE '%\_google\_%' ESCAPE '\' THEN 'Google'
       WHEN lower(campaign) LIKE '%\_fb\_%' ESCAPE '\' OR regexp_matches(lower(campaign), 'b2s.surround') THEN 'Facebook'
       WHEN lower(campaign) LIKE '%search%' THEN 'Google'
       WHEN channel = 'Display' AND lower(campaign) LIKE '%clicklink%' THEN 'Facebook'
       ELSE 'Other' END AS network
FROM (SELECT DISTINCT campaign, channel FROM visits WHERE channel IN ('Paid Search', 'Display'))
