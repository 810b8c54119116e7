-- Attribution outcome of property leads in the week 2026-08-10 .. 2026-08-16.
-- DuckDB dialect; input tables are views named after the tables.
WITH l AS (SELECT * FROM leads WHERE date BETWEEN DATE '2026-08-10' AND DATE '2026-08-16' AND category BETWEEN 1000 AND 1050),
s AS (
  SELECT client_id, visit_id, date,
         bool_or(channel IN ('Paid Search', 'Display') AND is_bot IS NOT TRUE) AS paid
  FROM visits WHERE date BETWEEN DATE '2026-08-10' AND DATE '2026-08-16' GROUP BY ALL
),
o AS (
  SELECT CASE WHEN s.paid THEN 'paid' WHEN s.client_id IS NOT NULL THEN 'unpaid' ELSE 'no_session' END AS outcome
  FROM l LEFT JOIN s ON s.client_id = l.client_id AND s.visit_id = l.visit_id AND s.date = l.date
)
SELECT g.outcome, CAST(COUNT(o.outcome) AS BIGINT) AS leads
FROM (VALUES ('paid'), ('unpaid'), ('no_session')) g(outcome) LEFT JOIN o ON o.outcome = g.outcome
GROUP BY g.outcome
