WITH strict AS (
  SELECT listing_id, name, online_order, book_table, location, rest_type, cuisines, listed_in_type,
         CASE WHEN regexp_full_match(regexp_replace(replace(rate, '/5', ''), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(regexp_replace(replace(rate, '/5', ''), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS clean_rate, CASE WHEN regexp_full_match(regexp_replace(replace(approx_cost_for_two, ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(regexp_replace(replace(approx_cost_for_two, ',', ''), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS clean_cost, CAST(votes AS DOUBLE) AS votes,
         CAST(len(string_split(coalesce(cuisines, ''), ',')) AS INTEGER) AS cuisine_count,
         CASE WHEN dish_liked IS NULL THEN 0 ELSE 1 END AS has_dish_liked,
         CASE WHEN regexp_full_match(regexp_replace(replace(approx_cost_for_two, ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(regexp_replace(replace(approx_cost_for_two, ',', ''), '^\s+|\s+$', '', 'g') AS DOUBLE) END / (CAST(len(string_split(coalesce(cuisines, ''), ',')) AS INTEGER) + 1) AS cost_per_cuisine
  FROM listings
  WHERE rate IS NOT NULL AND rate <> 'NEW' AND rate NOT LIKE '%-%'
    AND approx_cost_for_two IS NOT NULL AND approx_cost_for_two NOT LIKE '%-%' AND votes IS NOT NULL)
SELECT * FROM strict
