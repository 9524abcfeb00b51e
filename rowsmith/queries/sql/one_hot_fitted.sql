WITH vocabulary AS (
    SELECT list_sort(list_distinct(list(home_planet))) AS planets,
           list_sort(list_distinct(list(destination))) AS destinations
    FROM train_passengers
)
SELECT passenger_id,
       array_to_string([if(v = home_planet, '1', '0') FOR v IN known.planets], '')
           AS home_planet_bits,
       array_to_string([if(v = destination, '1', '0') FOR v IN known.destinations], '')
           AS destination_bits
FROM (SELECT *, (SELECT vocabulary FROM vocabulary) AS known FROM test_passengers)
