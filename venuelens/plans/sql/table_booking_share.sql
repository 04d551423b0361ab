WITH g AS (SELECT book_table, count(*) AS outlet_count FROM listings GROUP BY book_table),
t AS (SELECT sum(outlet_count) AS total FROM g)
SELECT book_table, outlet_count, CAST((CAST(outlet_count AS HUGEINT) * 20000 + total) // (2 * total) AS DOUBLE) / 100.0 AS percentage_share FROM g CROSS JOIN t
