SELECT model_name, passenger_id, predicted AS transported
FROM (${current_scores}) WHERE actual IS NULL
