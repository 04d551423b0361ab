WITH g AS (SELECT online_order, count(*) AS outlet_count FROM listings GROUP BY online_order),
t AS (SELECT sum(outlet_count) AS total FROM g)
SELECT online_order, outlet_count, CAST((CAST(outlet_count AS HUGEINT) * 20000 + total) // (2 * total) AS DOUBLE) / 100.0 AS percentage_share FROM g CROSS JOIN t
