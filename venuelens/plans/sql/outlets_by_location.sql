SELECT location, count(*) AS total_outlets FROM listings WHERE location IS NOT NULL
GROUP BY location ORDER BY total_outlets DESC, location
