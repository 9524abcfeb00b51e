WITH members AS (${parsed})
SELECT dataset, passenger_id, group_id, home_planet, destination FROM (${filled_from_context})
