WITH r AS (SELECT listing_id, name, location, CASE WHEN regexp_full_match(regexp_replace(substr(rate, 1, 3), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(regexp_replace(substr(rate, 1, 3), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS clean_rating, cuisines FROM listings WHERE rate IS NOT NULL AND rate NOT LIKE '%NEW%' AND rate NOT LIKE '%-%')
SELECT name, location, clean_rating, cuisines FROM r WHERE clean_rating < 3.5
ORDER BY clean_rating, listing_id LIMIT 15
