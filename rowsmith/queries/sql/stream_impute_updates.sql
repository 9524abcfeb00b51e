WITH training AS (SELECT * REPLACE (${sleeper_amounts}) FROM (${train})),
arrived AS (SELECT * REPLACE (${sleeper_amounts}) FROM (${updates}))
SELECT update_id, passenger_id, home_planet, destination, cryo_sleep, vip, age,
       ${total_spending} AS total_spending, total_spending > 0 AS has_spent, age <= 5 AS is_child
FROM (SELECT * REPLACE (${training_fills}) FROM arrived)
