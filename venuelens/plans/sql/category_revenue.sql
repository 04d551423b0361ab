WITH sales AS (SELECT DISTINCT ON (record_id) record_id, region, product_category, units_sold, unit_price, units_sold * unit_price AS revenue FROM sales_records)
SELECT product_category, coalesce(sum(revenue), 0.0) AS total_revenue FROM sales GROUP BY product_category
