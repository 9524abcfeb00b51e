SELECT * REPLACE (${known_measures}) FROM train_passengers ORDER BY passenger_id LIMIT 5
