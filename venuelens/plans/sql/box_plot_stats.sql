WITH dedup3 AS (
  SELECT min(listing_id) AS listing_id, name, online_order, book_table, rate, votes, location, rest_type, cuisines, approx_cost_for_two, listed_in_type
  FROM listings GROUP BY name, online_order, book_table, rate, votes, location, rest_type, cuisines, approx_cost_for_two, listed_in_type),
parsed3 AS (
  SELECT *, CASE WHEN regexp_full_match(regexp_replace(split_part(rate, '/', 1), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(regexp_replace(split_part(rate, '/', 1), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS r0, CASE WHEN regexp_full_match(regexp_replace(replace(approx_cost_for_two, ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(regexp_replace(replace(approx_cost_for_two, ',', ''), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS c0 FROM dedup3),
medians3 AS (SELECT median(r0) AS rating_median, median(c0) AS cost_median FROM parsed3),
eda3 AS (
  SELECT listing_id, name, online_order, book_table, rate, votes, location, rest_type, cuisines, approx_cost_for_two, listed_in_type,
         coalesce(r0, rating_median) AS clean_rate, coalesce(c0, cost_median) AS clean_cost,
         CASE WHEN lower(regexp_replace(online_order, '^\s+|\s+$', '', 'g')) = 'yes' THEN 1 ELSE 0 END AS is_online_order, CASE WHEN lower(regexp_replace(book_table, '^\s+|\s+$', '', 'g')) = 'yes' THEN 1 ELSE 0 END AS is_book_table
  FROM parsed3 CROSS JOIN medians3
  WHERE rest_type IS NOT NULL AND cuisines IS NOT NULL AND location IS NOT NULL),
dedup AS (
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
  FROM eda),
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
kept AS (
  SELECT listing_id, name, coalesce(online_order, 'No') AS online_order,
         coalesce(book_table, 'No') AS book_table, rate, CAST(coalesce(votes, 0) AS BIGINT) AS votes,
         location, coalesce(rest_type, 'Quick Bites') AS rest_type,
         coalesce(cuisines, 'North Indian') AS cuisines,
         coalesce(listed_in_type, 'Delivery') AS listed_in_type,
         CASE WHEN regexp_full_match(regexp_replace(split_part(rate, '/', 1), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(regexp_replace(split_part(rate, '/', 1), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS clean_rate, CASE WHEN regexp_full_match(regexp_replace(replace(approx_cost_for_two, ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(regexp_replace(replace(approx_cost_for_two, ',', ''), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS c0,
         CASE WHEN dish_liked IS NULL THEN 0 ELSE 1 END AS has_dish_liked
  FROM listings WHERE name IS NOT NULL AND location IS NOT NULL),
dstats AS (
  SELECT coalesce(median(c0), 400.0) AS cost_median, coalesce(avg(clean_rate), 3.5) AS prior_mean,
         coalesce(quantile_cont(CAST(votes AS DOUBLE), 0.6), 50.0) AS prior_votes FROM kept),
dash0 AS (
  SELECT k.*, coalesce(c0, cost_median) AS clean_cost, prior_mean, prior_votes
  FROM kept k CROSS JOIN dstats),
dash AS (
  SELECT listing_id, name, online_order, book_table, rate, votes, location, rest_type, cuisines,
         listed_in_type, clean_rate, clean_cost,
         CASE WHEN clean_cost <= 400 THEN 'Budget Friendly' WHEN clean_cost <= 800 THEN 'Mid-Range'
              ELSE 'Premium' END AS price_tier,
         CASE WHEN clean_rate IS NULL THEN prior_mean
              WHEN votes + prior_votes = 0 THEN NULL
              ELSE votes / (votes + prior_votes) * clean_rate
                   + prior_votes / (votes + prior_votes) * prior_mean END AS weighted_score,
         CAST(len(string_split(coalesce(cuisines, ''), ',')) AS INTEGER) AS cuisine_count, has_dish_liked,
         clean_cost / (CAST(len(string_split(coalesce(cuisines, ''), ',')) AS INTEGER) + 1) AS cost_per_cuisine,
         prior_mean, prior_votes
  FROM dash0),
faceted AS (SELECT * FROM dash WHERE coalesce(clean_rate, 0) >= 1.0)
SELECT 'cost_by_online_order' AS panel, group_value, n, q1, median, q3, iqr,
       min(v) FILTER (WHERE v >= q1 - 1.5 * iqr) AS lower_whisker, max(v) FILTER (WHERE v <= q3 + 1.5 * iqr) AS upper_whisker,
       count(*) FILTER (WHERE v < q1 - 1.5 * iqr OR v > q3 + 1.5 * iqr) AS outliers
FROM (SELECT g AS group_value, v, count(*) OVER w AS n, quantile_cont(v, 0.25) OVER w AS q1, quantile_cont(v, 0.5) OVER w AS median,
             quantile_cont(v, 0.75) OVER w AS q3, quantile_cont(v, 0.75) OVER w - quantile_cont(v, 0.25) OVER w AS iqr
      FROM (SELECT CAST(online_order AS VARCHAR) AS g, CAST(clean_cost AS DOUBLE) AS v FROM eda3) x
      WHERE g IS NOT NULL AND v IS NOT NULL WINDOW w AS (PARTITION BY g)) y
GROUP BY group_value, n, q1, median, q3, iqr
UNION ALL
SELECT 'rating_by_service' AS panel, group_value, n, q1, median, q3, iqr,
       min(v) FILTER (WHERE v >= q1 - 1.5 * iqr) AS lower_whisker, max(v) FILTER (WHERE v <= q3 + 1.5 * iqr) AS upper_whisker,
       count(*) FILTER (WHERE v < q1 - 1.5 * iqr OR v > q3 + 1.5 * iqr) AS outliers
FROM (SELECT g AS group_value, v, count(*) OVER w AS n, quantile_cont(v, 0.25) OVER w AS q1, quantile_cont(v, 0.5) OVER w AS median,
             quantile_cont(v, 0.75) OVER w AS q3, quantile_cont(v, 0.75) OVER w - quantile_cont(v, 0.25) OVER w AS iqr
      FROM (SELECT CAST(listed_in_type AS VARCHAR) AS g, CAST(clean_rate AS DOUBLE) AS v FROM segment) x
      WHERE g IS NOT NULL AND v IS NOT NULL WINDOW w AS (PARTITION BY g)) y
GROUP BY group_value, n, q1, median, q3, iqr
UNION ALL
SELECT 'rating_by_complexity' AS panel, group_value, n, q1, median, q3, iqr,
       min(v) FILTER (WHERE v >= q1 - 1.5 * iqr) AS lower_whisker, max(v) FILTER (WHERE v <= q3 + 1.5 * iqr) AS upper_whisker,
       count(*) FILTER (WHERE v < q1 - 1.5 * iqr OR v > q3 + 1.5 * iqr) AS outliers
FROM (SELECT g AS group_value, v, count(*) OVER w AS n, quantile_cont(v, 0.25) OVER w AS q1, quantile_cont(v, 0.5) OVER w AS median,
             quantile_cont(v, 0.75) OVER w AS q3, quantile_cont(v, 0.75) OVER w - quantile_cont(v, 0.25) OVER w AS iqr
      FROM (SELECT CAST(menu_complexity AS VARCHAR) AS g, CAST(clean_rate AS DOUBLE) AS v FROM market) x
      WHERE g IS NOT NULL AND v IS NOT NULL WINDOW w AS (PARTITION BY g)) y
GROUP BY group_value, n, q1, median, q3, iqr
UNION ALL
SELECT 'rating_by_booking' AS panel, group_value, n, q1, median, q3, iqr,
       min(v) FILTER (WHERE v >= q1 - 1.5 * iqr) AS lower_whisker, max(v) FILTER (WHERE v <= q3 + 1.5 * iqr) AS upper_whisker,
       count(*) FILTER (WHERE v < q1 - 1.5 * iqr OR v > q3 + 1.5 * iqr) AS outliers
FROM (SELECT g AS group_value, v, count(*) OVER w AS n, quantile_cont(v, 0.25) OVER w AS q1, quantile_cont(v, 0.5) OVER w AS median,
             quantile_cont(v, 0.75) OVER w AS q3, quantile_cont(v, 0.75) OVER w - quantile_cont(v, 0.25) OVER w AS iqr
      FROM (SELECT CAST(book_table AS VARCHAR) AS g, CAST(clean_rate AS DOUBLE) AS v FROM faceted) x
      WHERE g IS NOT NULL AND v IS NOT NULL WINDOW w AS (PARTITION BY g)) y
GROUP BY group_value, n, q1, median, q3, iqr
