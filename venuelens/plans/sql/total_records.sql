SELECT count(*) AS total_raw_records FROM listings
