WITH voted AS (
  SELECT listing_id,
         regexp_replace(coalesce(online_order, 'No'), '^\s+|\s+$', '', 'g') AS online_order,
         regexp_replace(coalesce(book_table, 'No'), '^\s+|\s+$', '', 'g') AS book_table,
         regexp_replace(coalesce(location, 'Other'), '^\s+|\s+$', '', 'g') AS location,
         regexp_replace(coalesce(rest_type, 'Other'), '^\s+|\s+$', '', 'g') AS rest_type,
         regexp_replace(coalesce(listed_in_type, 'Other'), '^\s+|\s+$', '', 'g') AS listed_in_type,
         CASE WHEN regexp_full_match(regexp_replace(split_part(rate, '/', 1), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(regexp_replace(split_part(rate, '/', 1), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS r0, CASE WHEN regexp_full_match(regexp_replace(replace(approx_cost_for_two, ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(regexp_replace(replace(approx_cost_for_two, ',', ''), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS c0,
         CAST(len(list_filter(string_split(coalesce(cuisines, ''), ','), lambda p: regexp_replace(p, '^\s+|\s+$', '', 'g') <> '')) AS INTEGER) AS cuisine_count,
         CASE WHEN dish_liked IS NULL THEN 0 ELSE 1 END AS has_dish_liked, votes
  FROM listings WHERE votes IS NOT NULL),
tmed AS (SELECT median(r0) AS rating_median, median(c0) AS cost_median FROM voted),
training AS (
  SELECT listing_id, online_order, book_table, location, rest_type, listed_in_type,
         coalesce(c0, cost_median) AS clean_cost, coalesce(r0, rating_median) AS clean_rate,
         cuisine_count, has_dish_liked,
         coalesce(c0, cost_median) / (cuisine_count + 1) AS cost_per_cuisine, votes,
         ln(1 + CAST(votes AS DOUBLE)) AS label
  FROM voted CROSS JOIN tmed)
SELECT * FROM training
