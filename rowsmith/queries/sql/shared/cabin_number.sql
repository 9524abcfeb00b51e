CASE WHEN regexp_full_match(string_split(cabin, '/')[2], ${decimal_pattern})
     THEN TRY_CAST(string_split(cabin, '/')[2] AS DOUBLE) END
