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
segment AS (
  SELECT *, CAST(len(string_split(coalesce(cuisines, ''), ',')) AS INTEGER) AS cuisine_count,
         CASE WHEN clean_cost <= 400 THEN 'Budget (Under Rs 400)'
              WHEN clean_cost <= 800 THEN 'Mid-Range (Rs 401 to 800)'
              ELSE 'Premium (Above Rs 800)' END AS price_tier,
         CASE WHEN clean_rate >= 4.0 THEN 'High Rated (4.0 to 5.0)'
              WHEN clean_rate >= 3.5 THEN 'Average (3.5 to 3.9)'
              ELSE 'Low Rated (Below 3.5)' END AS rating_tier
  FROM eda)
SELECT * FROM segment
