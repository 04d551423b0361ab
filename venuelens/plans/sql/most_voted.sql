SELECT name, location, votes, rate, approx_cost_for_two FROM listings
WHERE votes IS NOT NULL AND rate IS NOT NULL AND rate NOT LIKE '%NEW%'
ORDER BY votes DESC, listing_id LIMIT 10
