-- Repeated keys in the lookup tables.
-- DuckDB dialect; input tables are views named after the tables.
SELECT 'category_dim' AS lookup, COALESCE(CAST(category AS VARCHAR), '') AS key, CAST(COUNT(*) AS BIGINT) AS copies,
       COUNT(DISTINCT ROW(vertical)) > 1 AS conflicting
FROM category_dim GROUP BY category HAVING COUNT(*) >= 2
UNION ALL
SELECT 'price_tiers', concat_ws('|', COALESCE(CAST(city_id AS VARCHAR), ''), COALESCE(CAST(category AS VARCHAR), ''), COALESCE(ad_type, '')),
       COUNT(*), COUNT(DISTINCT ROW(mid_tier, high_tier)) > 1
FROM price_tiers GROUP BY city_id, category, ad_type HAVING COUNT(*) >= 2
UNION ALL
SELECT 'legacy_price_tiers', concat_ws('|', COALESCE(city_name, ''), COALESCE(ad_type, ''), COALESCE(CAST(category AS VARCHAR), '')),
       COUNT(*), COUNT(DISTINCT ROW(price_segment)) > 1
FROM legacy_price_tiers GROUP BY city_name, ad_type, category HAVING COUNT(*) >= 2
UNION ALL
SELECT 'primary_ads', COALESCE(CAST(ad_id AS VARCHAR), ''), COUNT(*), false
FROM primary_ads GROUP BY ad_id HAVING COUNT(*) >= 2
