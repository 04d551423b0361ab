WITH r AS (
  SELECT name, location, votes AS total_votes, rate,
         CAST(row_number() OVER (PARTITION BY location ORDER BY votes DESC, listing_id) AS INTEGER) AS vote_rank
  FROM listings WHERE votes IS NOT NULL AND location IS NOT NULL AND rate IS NOT NULL AND rate NOT LIKE '%NEW%' AND rate NOT LIKE '%-%')
SELECT * FROM r WHERE vote_rank <= 3 ORDER BY location, vote_rank
