WITH r AS (
  SELECT CASE WHEN CASE WHEN regexp_full_match(regexp_replace(replace(approx_cost_for_two, ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(regexp_replace(replace(approx_cost_for_two, ',', ''), '^\s+|\s+$', '', 'g') AS DOUBLE) END < 400 THEN 'Budget Tier (< 400)' WHEN CASE WHEN regexp_full_match(regexp_replace(replace(approx_cost_for_two, ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(regexp_replace(replace(approx_cost_for_two, ',', ''), '^\s+|\s+$', '', 'g') AS DOUBLE) END <= 800 THEN 'Mid Tier (400-800)'
              ELSE 'Premium Tier (> 800)' END AS pricing_tier, CASE WHEN regexp_full_match(regexp_replace(replace(rate, '/5', ''), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(regexp_replace(replace(rate, '/5', ''), '^\s+|\s+$', '', 'g') AS DECIMAL(24,6)) END AS rv
  FROM listings WHERE approx_cost_for_two IS NOT NULL AND rate IS NOT NULL AND rate NOT LIKE '%NEW%' AND rate NOT LIKE '%-%')
SELECT pricing_tier, count(*) AS total_outlets, CASE WHEN count(rv) > 0 THEN CAST(sign(sum(CAST((rv) * 1000000 AS HUGEINT))) * ((2 * abs(sum(CAST((rv) * 1000000 AS HUGEINT))) + (count(rv) * 10000)) // (2 * (count(rv) * 10000))) AS DOUBLE) / 100.0 END AS avg_segment_rating FROM r GROUP BY pricing_tier
ORDER BY avg_segment_rating DESC NULLS LAST, pricing_tier
