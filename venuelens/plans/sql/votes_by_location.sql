SELECT location, CAST(sum(votes) AS BIGINT) AS total_locality_votes, count(name) AS total_restaurants
FROM listings WHERE votes IS NOT NULL GROUP BY location
ORDER BY total_locality_votes DESC, location NULLS LAST LIMIT 10
