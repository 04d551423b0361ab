WITH sales AS (SELECT DISTINCT ON (record_id) record_id, region, product_category, units_sold, unit_price, units_sold * unit_price AS revenue FROM sales_records)
SELECT region, CAST(coalesce(sum(units_sold), 0) AS BIGINT) AS total_units, avg(unit_price) AS average_price,
       coalesce(sum(revenue), 0.0) AS total_revenue
FROM sales WHERE region IS NOT NULL GROUP BY region
