WITH kept AS (
  SELECT location, coalesce(rest_type, 'Quick Bites') AS rest_type,
         coalesce(listed_in_type, 'Delivery') AS listed_in_type
  FROM listings WHERE name IS NOT NULL AND location IS NOT NULL),
v AS (SELECT DISTINCT 'location' AS field, location AS value FROM kept
      UNION SELECT DISTINCT 'rest_type', rest_type FROM kept
      UNION SELECT DISTINCT 'listed_in_type', listed_in_type FROM kept)
SELECT field, value, CAST(row_number() OVER (PARTITION BY field ORDER BY value) AS INTEGER) AS sort_order FROM v
