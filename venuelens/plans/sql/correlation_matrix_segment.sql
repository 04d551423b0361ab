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
SELECT 'clean_rate' AS var_a, 'clean_rate' AS var_b, round_even((CASE WHEN regr_count(CAST(clean_rate AS DOUBLE), CAST(clean_rate AS DOUBLE)) >= 2 AND regr_sxx(CAST(clean_rate AS DOUBLE), CAST(clean_rate AS DOUBLE)) > 0 AND regr_syy(CAST(clean_rate AS DOUBLE), CAST(clean_rate AS DOUBLE)) > 0 THEN regr_sxy(CAST(clean_rate AS DOUBLE), CAST(clean_rate AS DOUBLE)) / sqrt(regr_sxx(CAST(clean_rate AS DOUBLE), CAST(clean_rate AS DOUBLE)) * regr_syy(CAST(clean_rate AS DOUBLE), CAST(clean_rate AS DOUBLE))) END) * 100, 0) / 100.0 AS r FROM segment
UNION ALL
SELECT 'clean_rate' AS var_a, 'clean_cost' AS var_b, round_even((CASE WHEN regr_count(CAST(clean_cost AS DOUBLE), CAST(clean_rate AS DOUBLE)) >= 2 AND regr_sxx(CAST(clean_cost AS DOUBLE), CAST(clean_rate AS DOUBLE)) > 0 AND regr_syy(CAST(clean_cost AS DOUBLE), CAST(clean_rate AS DOUBLE)) > 0 THEN regr_sxy(CAST(clean_cost AS DOUBLE), CAST(clean_rate AS DOUBLE)) / sqrt(regr_sxx(CAST(clean_cost AS DOUBLE), CAST(clean_rate AS DOUBLE)) * regr_syy(CAST(clean_cost AS DOUBLE), CAST(clean_rate AS DOUBLE))) END) * 100, 0) / 100.0 AS r FROM segment
UNION ALL
SELECT 'clean_rate' AS var_a, 'votes' AS var_b, round_even((CASE WHEN regr_count(CAST(votes AS DOUBLE), CAST(clean_rate AS DOUBLE)) >= 2 AND regr_sxx(CAST(votes AS DOUBLE), CAST(clean_rate AS DOUBLE)) > 0 AND regr_syy(CAST(votes AS DOUBLE), CAST(clean_rate AS DOUBLE)) > 0 THEN regr_sxy(CAST(votes AS DOUBLE), CAST(clean_rate AS DOUBLE)) / sqrt(regr_sxx(CAST(votes AS DOUBLE), CAST(clean_rate AS DOUBLE)) * regr_syy(CAST(votes AS DOUBLE), CAST(clean_rate AS DOUBLE))) END) * 100, 0) / 100.0 AS r FROM segment
UNION ALL
SELECT 'clean_rate' AS var_a, 'is_online_order' AS var_b, round_even((CASE WHEN regr_count(CAST(is_online_order AS DOUBLE), CAST(clean_rate AS DOUBLE)) >= 2 AND regr_sxx(CAST(is_online_order AS DOUBLE), CAST(clean_rate AS DOUBLE)) > 0 AND regr_syy(CAST(is_online_order AS DOUBLE), CAST(clean_rate AS DOUBLE)) > 0 THEN regr_sxy(CAST(is_online_order AS DOUBLE), CAST(clean_rate AS DOUBLE)) / sqrt(regr_sxx(CAST(is_online_order AS DOUBLE), CAST(clean_rate AS DOUBLE)) * regr_syy(CAST(is_online_order AS DOUBLE), CAST(clean_rate AS DOUBLE))) END) * 100, 0) / 100.0 AS r FROM segment
UNION ALL
SELECT 'clean_rate' AS var_a, 'is_book_table' AS var_b, round_even((CASE WHEN regr_count(CAST(is_book_table AS DOUBLE), CAST(clean_rate AS DOUBLE)) >= 2 AND regr_sxx(CAST(is_book_table AS DOUBLE), CAST(clean_rate AS DOUBLE)) > 0 AND regr_syy(CAST(is_book_table AS DOUBLE), CAST(clean_rate AS DOUBLE)) > 0 THEN regr_sxy(CAST(is_book_table AS DOUBLE), CAST(clean_rate AS DOUBLE)) / sqrt(regr_sxx(CAST(is_book_table AS DOUBLE), CAST(clean_rate AS DOUBLE)) * regr_syy(CAST(is_book_table AS DOUBLE), CAST(clean_rate AS DOUBLE))) END) * 100, 0) / 100.0 AS r FROM segment
UNION ALL
SELECT 'clean_rate' AS var_a, 'cuisine_count' AS var_b, round_even((CASE WHEN regr_count(CAST(cuisine_count AS DOUBLE), CAST(clean_rate AS DOUBLE)) >= 2 AND regr_sxx(CAST(cuisine_count AS DOUBLE), CAST(clean_rate AS DOUBLE)) > 0 AND regr_syy(CAST(cuisine_count AS DOUBLE), CAST(clean_rate AS DOUBLE)) > 0 THEN regr_sxy(CAST(cuisine_count AS DOUBLE), CAST(clean_rate AS DOUBLE)) / sqrt(regr_sxx(CAST(cuisine_count AS DOUBLE), CAST(clean_rate AS DOUBLE)) * regr_syy(CAST(cuisine_count AS DOUBLE), CAST(clean_rate AS DOUBLE))) END) * 100, 0) / 100.0 AS r FROM segment
UNION ALL
SELECT 'clean_cost' AS var_a, 'clean_rate' AS var_b, round_even((CASE WHEN regr_count(CAST(clean_rate AS DOUBLE), CAST(clean_cost AS DOUBLE)) >= 2 AND regr_sxx(CAST(clean_rate AS DOUBLE), CAST(clean_cost AS DOUBLE)) > 0 AND regr_syy(CAST(clean_rate AS DOUBLE), CAST(clean_cost AS DOUBLE)) > 0 THEN regr_sxy(CAST(clean_rate AS DOUBLE), CAST(clean_cost AS DOUBLE)) / sqrt(regr_sxx(CAST(clean_rate AS DOUBLE), CAST(clean_cost AS DOUBLE)) * regr_syy(CAST(clean_rate AS DOUBLE), CAST(clean_cost AS DOUBLE))) END) * 100, 0) / 100.0 AS r FROM segment
UNION ALL
SELECT 'clean_cost' AS var_a, 'clean_cost' AS var_b, round_even((CASE WHEN regr_count(CAST(clean_cost AS DOUBLE), CAST(clean_cost AS DOUBLE)) >= 2 AND regr_sxx(CAST(clean_cost AS DOUBLE), CAST(clean_cost AS DOUBLE)) > 0 AND regr_syy(CAST(clean_cost AS DOUBLE), CAST(clean_cost AS DOUBLE)) > 0 THEN regr_sxy(CAST(clean_cost AS DOUBLE), CAST(clean_cost AS DOUBLE)) / sqrt(regr_sxx(CAST(clean_cost AS DOUBLE), CAST(clean_cost AS DOUBLE)) * regr_syy(CAST(clean_cost AS DOUBLE), CAST(clean_cost AS DOUBLE))) END) * 100, 0) / 100.0 AS r FROM segment
UNION ALL
SELECT 'clean_cost' AS var_a, 'votes' AS var_b, round_even((CASE WHEN regr_count(CAST(votes AS DOUBLE), CAST(clean_cost AS DOUBLE)) >= 2 AND regr_sxx(CAST(votes AS DOUBLE), CAST(clean_cost AS DOUBLE)) > 0 AND regr_syy(CAST(votes AS DOUBLE), CAST(clean_cost AS DOUBLE)) > 0 THEN regr_sxy(CAST(votes AS DOUBLE), CAST(clean_cost AS DOUBLE)) / sqrt(regr_sxx(CAST(votes AS DOUBLE), CAST(clean_cost AS DOUBLE)) * regr_syy(CAST(votes AS DOUBLE), CAST(clean_cost AS DOUBLE))) END) * 100, 0) / 100.0 AS r FROM segment
UNION ALL
SELECT 'clean_cost' AS var_a, 'is_online_order' AS var_b, round_even((CASE WHEN regr_count(CAST(is_online_order AS DOUBLE), CAST(clean_cost AS DOUBLE)) >= 2 AND regr_sxx(CAST(is_online_order AS DOUBLE), CAST(clean_cost AS DOUBLE)) > 0 AND regr_syy(CAST(is_online_order AS DOUBLE), CAST(clean_cost AS DOUBLE)) > 0 THEN regr_sxy(CAST(is_online_order AS DOUBLE), CAST(clean_cost AS DOUBLE)) / sqrt(regr_sxx(CAST(is_online_order AS DOUBLE), CAST(clean_cost AS DOUBLE)) * regr_syy(CAST(is_online_order AS DOUBLE), CAST(clean_cost AS DOUBLE))) END) * 100, 0) / 100.0 AS r FROM segment
UNION ALL
SELECT 'clean_cost' AS var_a, 'is_book_table' AS var_b, round_even((CASE WHEN regr_count(CAST(is_book_table AS DOUBLE), CAST(clean_cost AS DOUBLE)) >= 2 AND regr_sxx(CAST(is_book_table AS DOUBLE), CAST(clean_cost AS DOUBLE)) > 0 AND regr_syy(CAST(is_book_table AS DOUBLE), CAST(clean_cost AS DOUBLE)) > 0 THEN regr_sxy(CAST(is_book_table AS DOUBLE), CAST(clean_cost AS DOUBLE)) / sqrt(regr_sxx(CAST(is_book_table AS DOUBLE), CAST(clean_cost AS DOUBLE)) * regr_syy(CAST(is_book_table AS DOUBLE), CAST(clean_cost AS DOUBLE))) END) * 100, 0) / 100.0 AS r FROM segment
UNION ALL
SELECT 'clean_cost' AS var_a, 'cuisine_count' AS var_b, round_even((CASE WHEN regr_count(CAST(cuisine_count AS DOUBLE), CAST(clean_cost AS DOUBLE)) >= 2 AND regr_sxx(CAST(cuisine_count AS DOUBLE), CAST(clean_cost AS DOUBLE)) > 0 AND regr_syy(CAST(cuisine_count AS DOUBLE), CAST(clean_cost AS DOUBLE)) > 0 THEN regr_sxy(CAST(cuisine_count AS DOUBLE), CAST(clean_cost AS DOUBLE)) / sqrt(regr_sxx(CAST(cuisine_count AS DOUBLE), CAST(clean_cost AS DOUBLE)) * regr_syy(CAST(cuisine_count AS DOUBLE), CAST(clean_cost AS DOUBLE))) END) * 100, 0) / 100.0 AS r FROM segment
UNION ALL
SELECT 'votes' AS var_a, 'clean_rate' AS var_b, round_even((CASE WHEN regr_count(CAST(clean_rate AS DOUBLE), CAST(votes AS DOUBLE)) >= 2 AND regr_sxx(CAST(clean_rate AS DOUBLE), CAST(votes AS DOUBLE)) > 0 AND regr_syy(CAST(clean_rate AS DOUBLE), CAST(votes AS DOUBLE)) > 0 THEN regr_sxy(CAST(clean_rate AS DOUBLE), CAST(votes AS DOUBLE)) / sqrt(regr_sxx(CAST(clean_rate AS DOUBLE), CAST(votes AS DOUBLE)) * regr_syy(CAST(clean_rate AS DOUBLE), CAST(votes AS DOUBLE))) END) * 100, 0) / 100.0 AS r FROM segment
UNION ALL
SELECT 'votes' AS var_a, 'clean_cost' AS var_b, round_even((CASE WHEN regr_count(CAST(clean_cost AS DOUBLE), CAST(votes AS DOUBLE)) >= 2 AND regr_sxx(CAST(clean_cost AS DOUBLE), CAST(votes AS DOUBLE)) > 0 AND regr_syy(CAST(clean_cost AS DOUBLE), CAST(votes AS DOUBLE)) > 0 THEN regr_sxy(CAST(clean_cost AS DOUBLE), CAST(votes AS DOUBLE)) / sqrt(regr_sxx(CAST(clean_cost AS DOUBLE), CAST(votes AS DOUBLE)) * regr_syy(CAST(clean_cost AS DOUBLE), CAST(votes AS DOUBLE))) END) * 100, 0) / 100.0 AS r FROM segment
UNION ALL
SELECT 'votes' AS var_a, 'votes' AS var_b, round_even((CASE WHEN regr_count(CAST(votes AS DOUBLE), CAST(votes AS DOUBLE)) >= 2 AND regr_sxx(CAST(votes AS DOUBLE), CAST(votes AS DOUBLE)) > 0 AND regr_syy(CAST(votes AS DOUBLE), CAST(votes AS DOUBLE)) > 0 THEN regr_sxy(CAST(votes AS DOUBLE), CAST(votes AS DOUBLE)) / sqrt(regr_sxx(CAST(votes AS DOUBLE), CAST(votes AS DOUBLE)) * regr_syy(CAST(votes AS DOUBLE), CAST(votes AS DOUBLE))) END) * 100, 0) / 100.0 AS r FROM segment
UNION ALL
SELECT 'votes' AS var_a, 'is_online_order' AS var_b, round_even((CASE WHEN regr_count(CAST(is_online_order AS DOUBLE), CAST(votes AS DOUBLE)) >= 2 AND regr_sxx(CAST(is_online_order AS DOUBLE), CAST(votes AS DOUBLE)) > 0 AND regr_syy(CAST(is_online_order AS DOUBLE), CAST(votes AS DOUBLE)) > 0 THEN regr_sxy(CAST(is_online_order AS DOUBLE), CAST(votes AS DOUBLE)) / sqrt(regr_sxx(CAST(is_online_order AS DOUBLE), CAST(votes AS DOUBLE)) * regr_syy(CAST(is_online_order AS DOUBLE), CAST(votes AS DOUBLE))) END) * 100, 0) / 100.0 AS r FROM segment
UNION ALL
SELECT 'votes' AS var_a, 'is_book_table' AS var_b, round_even((CASE WHEN regr_count(CAST(is_book_table AS DOUBLE), CAST(votes AS DOUBLE)) >= 2 AND regr_sxx(CAST(is_book_table AS DOUBLE), CAST(votes AS DOUBLE)) > 0 AND regr_syy(CAST(is_book_table AS DOUBLE), CAST(votes AS DOUBLE)) > 0 THEN regr_sxy(CAST(is_book_table AS DOUBLE), CAST(votes AS DOUBLE)) / sqrt(regr_sxx(CAST(is_book_table AS DOUBLE), CAST(votes AS DOUBLE)) * regr_syy(CAST(is_book_table AS DOUBLE), CAST(votes AS DOUBLE))) END) * 100, 0) / 100.0 AS r FROM segment
UNION ALL
SELECT 'votes' AS var_a, 'cuisine_count' AS var_b, round_even((CASE WHEN regr_count(CAST(cuisine_count AS DOUBLE), CAST(votes AS DOUBLE)) >= 2 AND regr_sxx(CAST(cuisine_count AS DOUBLE), CAST(votes AS DOUBLE)) > 0 AND regr_syy(CAST(cuisine_count AS DOUBLE), CAST(votes AS DOUBLE)) > 0 THEN regr_sxy(CAST(cuisine_count AS DOUBLE), CAST(votes AS DOUBLE)) / sqrt(regr_sxx(CAST(cuisine_count AS DOUBLE), CAST(votes AS DOUBLE)) * regr_syy(CAST(cuisine_count AS DOUBLE), CAST(votes AS DOUBLE))) END) * 100, 0) / 100.0 AS r FROM segment
UNION ALL
SELECT 'is_online_order' AS var_a, 'clean_rate' AS var_b, round_even((CASE WHEN regr_count(CAST(clean_rate AS DOUBLE), CAST(is_online_order AS DOUBLE)) >= 2 AND regr_sxx(CAST(clean_rate AS DOUBLE), CAST(is_online_order AS DOUBLE)) > 0 AND regr_syy(CAST(clean_rate AS DOUBLE), CAST(is_online_order AS DOUBLE)) > 0 THEN regr_sxy(CAST(clean_rate AS DOUBLE), CAST(is_online_order AS DOUBLE)) / sqrt(regr_sxx(CAST(clean_rate AS DOUBLE), CAST(is_online_order AS DOUBLE)) * regr_syy(CAST(clean_rate AS DOUBLE), CAST(is_online_order AS DOUBLE))) END) * 100, 0) / 100.0 AS r FROM segment
UNION ALL
SELECT 'is_online_order' AS var_a, 'clean_cost' AS var_b, round_even((CASE WHEN regr_count(CAST(clean_cost AS DOUBLE), CAST(is_online_order AS DOUBLE)) >= 2 AND regr_sxx(CAST(clean_cost AS DOUBLE), CAST(is_online_order AS DOUBLE)) > 0 AND regr_syy(CAST(clean_cost AS DOUBLE), CAST(is_online_order AS DOUBLE)) > 0 THEN regr_sxy(CAST(clean_cost AS DOUBLE), CAST(is_online_order AS DOUBLE)) / sqrt(regr_sxx(CAST(clean_cost AS DOUBLE), CAST(is_online_order AS DOUBLE)) * regr_syy(CAST(clean_cost AS DOUBLE), CAST(is_online_order AS DOUBLE))) END) * 100, 0) / 100.0 AS r FROM segment
UNION ALL
SELECT 'is_online_order' AS var_a, 'votes' AS var_b, round_even((CASE WHEN regr_count(CAST(votes AS DOUBLE), CAST(is_online_order AS DOUBLE)) >= 2 AND regr_sxx(CAST(votes AS DOUBLE), CAST(is_online_order AS DOUBLE)) > 0 AND regr_syy(CAST(votes AS DOUBLE), CAST(is_online_order AS DOUBLE)) > 0 THEN regr_sxy(CAST(votes AS DOUBLE), CAST(is_online_order AS DOUBLE)) / sqrt(regr_sxx(CAST(votes AS DOUBLE), CAST(is_online_order AS DOUBLE)) * regr_syy(CAST(votes AS DOUBLE), CAST(is_online_order AS DOUBLE))) END) * 100, 0) / 100.0 AS r FROM segment
UNION ALL
SELECT 'is_online_order' AS var_a, 'is_online_order' AS var_b, round_even((CASE WHEN regr_count(CAST(is_online_order AS DOUBLE), CAST(is_online_order AS DOUBLE)) >= 2 AND regr_sxx(CAST(is_online_order AS DOUBLE), CAST(is_online_order AS DOUBLE)) > 0 AND regr_syy(CAST(is_online_order AS DOUBLE), CAST(is_online_order AS DOUBLE)) > 0 THEN regr_sxy(CAST(is_online_order AS DOUBLE), CAST(is_online_order AS DOUBLE)) / sqrt(regr_sxx(CAST(is_online_order AS DOUBLE), CAST(is_online_order AS DOUBLE)) * regr_syy(CAST(is_online_order AS DOUBLE), CAST(is_online_order AS DOUBLE))) END) * 100, 0) / 100.0 AS r FROM segment
UNION ALL
SELECT 'is_online_order' AS var_a, 'is_book_table' AS var_b, round_even((CASE WHEN regr_count(CAST(is_book_table AS DOUBLE), CAST(is_online_order AS DOUBLE)) >= 2 AND regr_sxx(CAST(is_book_table AS DOUBLE), CAST(is_online_order AS DOUBLE)) > 0 AND regr_syy(CAST(is_book_table AS DOUBLE), CAST(is_online_order AS DOUBLE)) > 0 THEN regr_sxy(CAST(is_book_table AS DOUBLE), CAST(is_online_order AS DOUBLE)) / sqrt(regr_sxx(CAST(is_book_table AS DOUBLE), CAST(is_online_order AS DOUBLE)) * regr_syy(CAST(is_book_table AS DOUBLE), CAST(is_online_order AS DOUBLE))) END) * 100, 0) / 100.0 AS r FROM segment
UNION ALL
SELECT 'is_online_order' AS var_a, 'cuisine_count' AS var_b, round_even((CASE WHEN regr_count(CAST(cuisine_count AS DOUBLE), CAST(is_online_order AS DOUBLE)) >= 2 AND regr_sxx(CAST(cuisine_count AS DOUBLE), CAST(is_online_order AS DOUBLE)) > 0 AND regr_syy(CAST(cuisine_count AS DOUBLE), CAST(is_online_order AS DOUBLE)) > 0 THEN regr_sxy(CAST(cuisine_count AS DOUBLE), CAST(is_online_order AS DOUBLE)) / sqrt(regr_sxx(CAST(cuisine_count AS DOUBLE), CAST(is_online_order AS DOUBLE)) * regr_syy(CAST(cuisine_count AS DOUBLE), CAST(is_online_order AS DOUBLE))) END) * 100, 0) / 100.0 AS r FROM segment
UNION ALL
SELECT 'is_book_table' AS var_a, 'clean_rate' AS var_b, round_even((CASE WHEN regr_count(CAST(clean_rate AS DOUBLE), CAST(is_book_table AS DOUBLE)) >= 2 AND regr_sxx(CAST(clean_rate AS DOUBLE), CAST(is_book_table AS DOUBLE)) > 0 AND regr_syy(CAST(clean_rate AS DOUBLE), CAST(is_book_table AS DOUBLE)) > 0 THEN regr_sxy(CAST(clean_rate AS DOUBLE), CAST(is_book_table AS DOUBLE)) / sqrt(regr_sxx(CAST(clean_rate AS DOUBLE), CAST(is_book_table AS DOUBLE)) * regr_syy(CAST(clean_rate AS DOUBLE), CAST(is_book_table AS DOUBLE))) END) * 100, 0) / 100.0 AS r FROM segment
UNION ALL
SELECT 'is_book_table' AS var_a, 'clean_cost' AS var_b, round_even((CASE WHEN regr_count(CAST(clean_cost AS DOUBLE), CAST(is_book_table AS DOUBLE)) >= 2 AND regr_sxx(CAST(clean_cost AS DOUBLE), CAST(is_book_table AS DOUBLE)) > 0 AND regr_syy(CAST(clean_cost AS DOUBLE), CAST(is_book_table AS DOUBLE)) > 0 THEN regr_sxy(CAST(clean_cost AS DOUBLE), CAST(is_book_table AS DOUBLE)) / sqrt(regr_sxx(CAST(clean_cost AS DOUBLE), CAST(is_book_table AS DOUBLE)) * regr_syy(CAST(clean_cost AS DOUBLE), CAST(is_book_table AS DOUBLE))) END) * 100, 0) / 100.0 AS r FROM segment
UNION ALL
SELECT 'is_book_table' AS var_a, 'votes' AS var_b, round_even((CASE WHEN regr_count(CAST(votes AS DOUBLE), CAST(is_book_table AS DOUBLE)) >= 2 AND regr_sxx(CAST(votes AS DOUBLE), CAST(is_book_table AS DOUBLE)) > 0 AND regr_syy(CAST(votes AS DOUBLE), CAST(is_book_table AS DOUBLE)) > 0 THEN regr_sxy(CAST(votes AS DOUBLE), CAST(is_book_table AS DOUBLE)) / sqrt(regr_sxx(CAST(votes AS DOUBLE), CAST(is_book_table AS DOUBLE)) * regr_syy(CAST(votes AS DOUBLE), CAST(is_book_table AS DOUBLE))) END) * 100, 0) / 100.0 AS r FROM segment
UNION ALL
SELECT 'is_book_table' AS var_a, 'is_online_order' AS var_b, round_even((CASE WHEN regr_count(CAST(is_online_order AS DOUBLE), CAST(is_book_table AS DOUBLE)) >= 2 AND regr_sxx(CAST(is_online_order AS DOUBLE), CAST(is_book_table AS DOUBLE)) > 0 AND regr_syy(CAST(is_online_order AS DOUBLE), CAST(is_book_table AS DOUBLE)) > 0 THEN regr_sxy(CAST(is_online_order AS DOUBLE), CAST(is_book_table AS DOUBLE)) / sqrt(regr_sxx(CAST(is_online_order AS DOUBLE), CAST(is_book_table AS DOUBLE)) * regr_syy(CAST(is_online_order AS DOUBLE), CAST(is_book_table AS DOUBLE))) END) * 100, 0) / 100.0 AS r FROM segment
UNION ALL
SELECT 'is_book_table' AS var_a, 'is_book_table' AS var_b, round_even((CASE WHEN regr_count(CAST(is_book_table AS DOUBLE), CAST(is_book_table AS DOUBLE)) >= 2 AND regr_sxx(CAST(is_book_table AS DOUBLE), CAST(is_book_table AS DOUBLE)) > 0 AND regr_syy(CAST(is_book_table AS DOUBLE), CAST(is_book_table AS DOUBLE)) > 0 THEN regr_sxy(CAST(is_book_table AS DOUBLE), CAST(is_book_table AS DOUBLE)) / sqrt(regr_sxx(CAST(is_book_table AS DOUBLE), CAST(is_book_table AS DOUBLE)) * regr_syy(CAST(is_book_table AS DOUBLE), CAST(is_book_table AS DOUBLE))) END) * 100, 0) / 100.0 AS r FROM segment
UNION ALL
SELECT 'is_book_table' AS var_a, 'cuisine_count' AS var_b, round_even((CASE WHEN regr_count(CAST(cuisine_count AS DOUBLE), CAST(is_book_table AS DOUBLE)) >= 2 AND regr_sxx(CAST(cuisine_count AS DOUBLE), CAST(is_book_table AS DOUBLE)) > 0 AND regr_syy(CAST(cuisine_count AS DOUBLE), CAST(is_book_table AS DOUBLE)) > 0 THEN regr_sxy(CAST(cuisine_count AS DOUBLE), CAST(is_book_table AS DOUBLE)) / sqrt(regr_sxx(CAST(cuisine_count AS DOUBLE), CAST(is_book_table AS DOUBLE)) * regr_syy(CAST(cuisine_count AS DOUBLE), CAST(is_book_table AS DOUBLE))) END) * 100, 0) / 100.0 AS r FROM segment
UNION ALL
SELECT 'cuisine_count' AS var_a, 'clean_rate' AS var_b, round_even((CASE WHEN regr_count(CAST(clean_rate AS DOUBLE), CAST(cuisine_count AS DOUBLE)) >= 2 AND regr_sxx(CAST(clean_rate AS DOUBLE), CAST(cuisine_count AS DOUBLE)) > 0 AND regr_syy(CAST(clean_rate AS DOUBLE), CAST(cuisine_count AS DOUBLE)) > 0 THEN regr_sxy(CAST(clean_rate AS DOUBLE), CAST(cuisine_count AS DOUBLE)) / sqrt(regr_sxx(CAST(clean_rate AS DOUBLE), CAST(cuisine_count AS DOUBLE)) * regr_syy(CAST(clean_rate AS DOUBLE), CAST(cuisine_count AS DOUBLE))) END) * 100, 0) / 100.0 AS r FROM segment
UNION ALL
SELECT 'cuisine_count' AS var_a, 'clean_cost' AS var_b, round_even((CASE WHEN regr_count(CAST(clean_cost AS DOUBLE), CAST(cuisine_count AS DOUBLE)) >= 2 AND regr_sxx(CAST(clean_cost AS DOUBLE), CAST(cuisine_count AS DOUBLE)) > 0 AND regr_syy(CAST(clean_cost AS DOUBLE), CAST(cuisine_count AS DOUBLE)) > 0 THEN regr_sxy(CAST(clean_cost AS DOUBLE), CAST(cuisine_count AS DOUBLE)) / sqrt(regr_sxx(CAST(clean_cost AS DOUBLE), CAST(cuisine_count AS DOUBLE)) * regr_syy(CAST(clean_cost AS DOUBLE), CAST(cuisine_count AS DOUBLE))) END) * 100, 0) / 100.0 AS r FROM segment
UNION ALL
SELECT 'cuisine_count' AS var_a, 'votes' AS var_b, round_even((CASE WHEN regr_count(CAST(votes AS DOUBLE), CAST(cuisine_count AS DOUBLE)) >= 2 AND regr_sxx(CAST(votes AS DOUBLE), CAST(cuisine_count AS DOUBLE)) > 0 AND regr_syy(CAST(votes AS DOUBLE), CAST(cuisine_count AS DOUBLE)) > 0 THEN regr_sxy(CAST(votes AS DOUBLE), CAST(cuisine_count AS DOUBLE)) / sqrt(regr_sxx(CAST(votes AS DOUBLE), CAST(cuisine_count AS DOUBLE)) * regr_syy(CAST(votes AS DOUBLE), CAST(cuisine_count AS DOUBLE))) END) * 100, 0) / 100.0 AS r FROM segment
UNION ALL
SELECT 'cuisine_count' AS var_a, 'is_online_order' AS var_b, round_even((CASE WHEN regr_count(CAST(is_online_order AS DOUBLE), CAST(cuisine_count AS DOUBLE)) >= 2 AND regr_sxx(CAST(is_online_order AS DOUBLE), CAST(cuisine_count AS DOUBLE)) > 0 AND regr_syy(CAST(is_online_order AS DOUBLE), CAST(cuisine_count AS DOUBLE)) > 0 THEN regr_sxy(CAST(is_online_order AS DOUBLE), CAST(cuisine_count AS DOUBLE)) / sqrt(regr_sxx(CAST(is_online_order AS DOUBLE), CAST(cuisine_count AS DOUBLE)) * regr_syy(CAST(is_online_order AS DOUBLE), CAST(cuisine_count AS DOUBLE))) END) * 100, 0) / 100.0 AS r FROM segment
UNION ALL
SELECT 'cuisine_count' AS var_a, 'is_book_table' AS var_b, round_even((CASE WHEN regr_count(CAST(is_book_table AS DOUBLE), CAST(cuisine_count AS DOUBLE)) >= 2 AND regr_sxx(CAST(is_book_table AS DOUBLE), CAST(cuisine_count AS DOUBLE)) > 0 AND regr_syy(CAST(is_book_table AS DOUBLE), CAST(cuisine_count AS DOUBLE)) > 0 THEN regr_sxy(CAST(is_book_table AS DOUBLE), CAST(cuisine_count AS DOUBLE)) / sqrt(regr_sxx(CAST(is_book_table AS DOUBLE), CAST(cuisine_count AS DOUBLE)) * regr_syy(CAST(is_book_table AS DOUBLE), CAST(cuisine_count AS DOUBLE))) END) * 100, 0) / 100.0 AS r FROM segment
UNION ALL
SELECT 'cuisine_count' AS var_a, 'cuisine_count' AS var_b, round_even((CASE WHEN regr_count(CAST(cuisine_count AS DOUBLE), CAST(cuisine_count AS DOUBLE)) >= 2 AND regr_sxx(CAST(cuisine_count AS DOUBLE), CAST(cuisine_count AS DOUBLE)) > 0 AND regr_syy(CAST(cuisine_count AS DOUBLE), CAST(cuisine_count AS DOUBLE)) > 0 THEN regr_sxy(CAST(cuisine_count AS DOUBLE), CAST(cuisine_count AS DOUBLE)) / sqrt(regr_sxx(CAST(cuisine_count AS DOUBLE), CAST(cuisine_count AS DOUBLE)) * regr_syy(CAST(cuisine_count AS DOUBLE), CAST(cuisine_count AS DOUBLE))) END) * 100, 0) / 100.0 AS r FROM segment
