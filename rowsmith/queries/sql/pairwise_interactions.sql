SELECT *,
       age * cryo_sleep AS age_x_cryo_sleep,
       age * is_toddler AS age_x_is_toddler,
       age * total_spend AS age_x_total_spend,
       age * side_s AS age_x_side_s,
       age * side_unknown AS age_x_side_unknown,
       cryo_sleep * is_toddler AS cryo_sleep_x_is_toddler,
       cryo_sleep * total_spend AS cryo_sleep_x_total_spend,
       cryo_sleep * side_s AS cryo_sleep_x_side_s,
       cryo_sleep * side_unknown AS cryo_sleep_x_side_unknown,
       is_toddler * total_spend AS is_toddler_x_total_spend,
       is_toddler * side_s AS is_toddler_x_side_s,
       is_toddler * side_unknown AS is_toddler_x_side_unknown,
       total_spend * side_s AS total_spend_x_side_s,
       total_spend * side_unknown AS total_spend_x_side_unknown,
       side_s * side_unknown AS side_s_x_side_unknown
FROM (
    SELECT passenger_id,
           (COLUMNS(* EXCLUDE (passenger_id)) - avg(COLUMNS(* EXCLUDE (passenger_id))) OVER ())
               / coalesce(nullif(stddev_pop(COLUMNS(* EXCLUDE (passenger_id))) OVER (), 0), 1)
    FROM (SELECT * EXCLUDE (transported) FROM (${compact_features}))
)
