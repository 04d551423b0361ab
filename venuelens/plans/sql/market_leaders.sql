SELECT name, location, rate, votes, cuisines FROM listings
WHERE rate IS NOT NULL AND rate NOT LIKE '%NEW%' AND CASE WHEN regexp_full_match(regexp_replace(substr(rate, 1, 3), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(regexp_replace(substr(rate, 1, 3), '^\s+|\s+$', '', 'g') AS DOUBLE) END >= 4.5 AND votes > 500
ORDER BY votes DESC, listing_id
