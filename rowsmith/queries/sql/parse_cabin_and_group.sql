SELECT passenger_id, group_id, cabin_deck, cabin_num, cabin_side,
       coalesce(string_split(cabin, '/')[-1], 'Unknown') AS last_piece
FROM (${train})
