(regexp_full_match(group_id, ' *[+-]?[0-9]+ *')
    AND regexp_full_match(split_part(passenger_id, '_', 1), ' *[+-]?[0-9]+ *')
    AND TRY_CAST(group_id AS BIGINT) = TRY_CAST(split_part(passenger_id, '_', 1) AS BIGINT))
