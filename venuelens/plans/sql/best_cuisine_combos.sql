SELECT cuisines, count(*) AS restaurant_count, CASE WHEN count(CASE WHEN regexp_full_match(regexp_replace(substr(rate, 1, 3), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(regexp_replace(substr(rate, 1, 3), '^\s+|\s+$', '', 'g') AS DECIMAL(24,6)) END) > 0 THEN CAST(sign(sum(CAST((CASE WHEN regexp_full_match(regexp_replace(substr(rate, 1, 3), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(regexp_replace(substr(rate, 1, 3), '^\s+|\s+$', '', 'g') AS DECIMAL(24,6)) END) * 1000000 AS HUGEINT))) * ((2 * abs(sum(CAST((CASE WHEN regexp_full_match(regexp_replace(substr(rate, 1, 3), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(regexp_replace(substr(rate, 1, 3), '^\s+|\s+$', '', 'g') AS DECIMAL(24,6)) END) * 1000000 AS HUGEINT))) + (count(CASE WHEN regexp_full_match(regexp_replace(substr(rate, 1, 3), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(regexp_replace(substr(rate, 1, 3), '^\s+|\s+$', '', 'g') AS DECIMAL(24,6)) END) * 10000)) // (2 * (count(CASE WHEN regexp_full_match(regexp_replace(substr(rate, 1, 3), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(regexp_replace(substr(rate, 1, 3), '^\s+|\s+$', '', 'g') AS DECIMAL(24,6)) END) * 10000))) AS DOUBLE) / 100.0 END AS avg_cuisine_rating
FROM listings WHERE rate IS NOT NULL AND rate NOT LIKE '%NEW%' AND rate NOT LIKE '%-%' AND cuisines IS NOT NULL GROUP BY cuisines HAVING count(*) > 30
ORDER BY avg_cuisine_rating DESC NULLS LAST, cuisines LIMIT 10
