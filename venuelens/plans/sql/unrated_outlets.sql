SELECT count(*) FILTER (WHERE rate IS NULL OR rate LIKE '%NEW%' OR rate LIKE '%-%') AS unrated_or_new_outlets FROM listings
