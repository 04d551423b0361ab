WITH kept AS (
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
faceted AS (SELECT * FROM dash WHERE coalesce(clean_rate, 0) >= 1.0),
r AS (SELECT *, row_number() OVER (ORDER BY weighted_score DESC, listing_id) AS rank_no FROM faceted WHERE weighted_score IS NOT NULL)
SELECT CAST(rank_no AS INTEGER) AS rank_no, listing_id, name AS Establishment, location AS Locality,
       round_even((clean_rate) * 100, 0) / 100.0 AS "Raw Rating", votes AS Reviews, round_even((weighted_score) * 100, 0) / 100.0 AS "Bayesian Index",
       round_even((clean_cost) * 100, 0) / 100.0 AS "Cost (2 Pax)", cuisines AS Cuisines
FROM r WHERE rank_no <= 30 ORDER BY rank_no
