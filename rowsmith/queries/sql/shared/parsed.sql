SELECT *,
       split_part(passenger_id, '_', 1) AS group_id,
       string_split(cabin, '/')[1] AS cabin_deck,
       ${cabin_number} AS cabin_num,
       string_split(cabin, '/')[3] AS cabin_side
FROM (${passengers})
