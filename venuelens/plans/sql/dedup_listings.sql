SELECT min(listing_id) AS listing_id, name, online_order, book_table, rate, votes, location, rest_type, cuisines, approx_cost_for_two, listed_in_type FROM listings GROUP BY name, online_order, book_table, rate, votes, location, rest_type, cuisines, approx_cost_for_two, listed_in_type
