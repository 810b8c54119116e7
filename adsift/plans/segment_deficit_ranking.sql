-- The latest week's segments ranked by lead deficit, largest first.
-- DuckDB dialect; input tables are views named after the tables.
SELECT CAST(ROW_NUMBER() OVER (ORDER BY lead_deficit DESC NULLS LAST, segment_full) AS INTEGER) AS rank,
       segment_full, lead_deficit
FROM segment_effectiveness WHERE week_ending = (SELECT MAX(week_ending) FROM segment_effectiveness)
