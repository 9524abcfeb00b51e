WITH sides AS (SELECT passenger_id, last_piece AS side FROM (${parse_cabin_and_group}))
SELECT passenger_id, side,
       array_to_string([if(v = side, '1', '0') FOR v IN categories[2:]], '') AS side_bits
FROM (SELECT *, (SELECT list_sort(list(DISTINCT side)) FROM sides) AS categories FROM sides)
