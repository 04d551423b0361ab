WITH g AS (SELECT location, CAST(sum(votes) AS BIGINT) AS locality_votes FROM listings
  WHERE votes IS NOT NULL AND location IS NOT NULL GROUP BY location)
SELECT location, locality_votes,
       CAST(sum(locality_votes) OVER (ORDER BY locality_votes DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_total_votes
FROM g ORDER BY locality_votes DESC, location
