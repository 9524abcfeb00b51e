WITH training AS (${train})
SELECT passenger_id, home_planet, cryo_sleep, destination, age, vip, ${amounts}
FROM (SELECT * REPLACE (${training_fills}) FROM (${passengers}) WHERE dataset = 'test')
