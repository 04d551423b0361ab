WITH sales AS (SELECT DISTINCT ON (record_id) record_id, region, product_category, units_sold, unit_price, units_sold * unit_price AS revenue FROM sales_records)
SELECT record_id, region, product_category, revenue FROM sales WHERE revenue > 3500
