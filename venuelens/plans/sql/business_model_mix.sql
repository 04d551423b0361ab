WITH dedup AS (
  SELECT min(listing_id) AS listing_id, name, online_order, book_table, rate, votes, location, rest_type, cuisines, approx_cost_for_two, listed_in_type
  FROM listings GROUP BY name, online_order, book_table, rate, votes, location, rest_type, cuisines, approx_cost_for_two, listed_in_type),
parsed AS (
  SELECT *, CASE WHEN regexp_full_match(regexp_replace(split_part(rate, '/', 1), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(regexp_replace(split_part(rate, '/', 1), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS r0, CASE WHEN regexp_full_match(regexp_replace(replace(approx_cost_for_two, ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(regexp_replace(replace(approx_cost_for_two, ',', ''), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS c0 FROM dedup),
medians AS (SELECT median(r0) AS rating_median, median(c0) AS cost_median FROM parsed),
eda AS (
  SELECT listing_id, name, online_order, book_table, rate, votes, location, rest_type, cuisines, approx_cost_for_two, listed_in_type,
         coalesce(r0, rating_median) AS clean_rate, coalesce(c0, cost_median) AS clean_cost,
         CASE WHEN lower(regexp_replace(online_order, '^\s+|\s+$', '', 'g')) = 'yes' THEN 1 ELSE 0 END AS is_online_order, CASE WHEN lower(regexp_replace(book_table, '^\s+|\s+$', '', 'g')) = 'yes' THEN 1 ELSE 0 END AS is_book_table
  FROM parsed CROSS JOIN medians
  WHERE rest_type IS NOT NULL AND cuisines IS NOT NULL AND location IS NOT NULL AND listed_in_type IS NOT NULL),
market0 AS (SELECT *, CAST(len(string_split(coalesce(cuisines, ''), ',')) AS INTEGER) AS cuisine_count FROM eda),
market AS (
  SELECT *,
         CASE WHEN cuisine_count <= 2 THEN 'Focused (1-2)' WHEN cuisine_count <= 4 THEN 'Standard (3-4)'
              ELSE 'Extensive (5+)' END AS menu_complexity,
         CASE WHEN is_online_order = 1 AND is_book_table = 1 THEN 'Hybrid Full-Service'
              WHEN is_online_order = 1 AND is_book_table = 0 THEN 'Delivery-First'
              WHEN is_online_order = 0 AND is_book_table = 1 THEN 'Premium Dine-in'
              ELSE 'Traditional Offline' END AS business_model,
         regexp_replace(split_part(rest_type, ',', 1), '^\s+|\s+$', '', 'g') AS primary_format
  FROM market0),
g AS (SELECT business_model, count(*) AS outlet_count FROM market GROUP BY business_model),
t AS (SELECT sum(outlet_count) AS total FROM g)
SELECT business_model, outlet_count, round_even((outlet_count * 100.0 / total) * 10, 0) / 10.0 AS share_pct FROM g CROSS JOIN t
