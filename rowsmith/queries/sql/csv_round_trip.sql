SELECT * REPLACE (
    ${known_measures},
    nullif(passenger_id, '') AS passenger_id,
    nullif(home_planet, '') AS home_planet,
    nullif(cabin, '') AS cabin,
    nullif(destination, '') AS destination,
    nullif(full_name, '') AS full_name
)
FROM train_passengers
