-- One row per passenger and known categorical value.
UNPIVOT (
    SELECT dataset, transported, home_planet, destination, cabin_deck, cabin_side,
           ${age_group} AS age_group, cryo_sleep::VARCHAR AS cryo_sleep, vip::VARCHAR AS vip
    FROM (${parsed})
) ON COLUMNS(* EXCLUDE (dataset, transported)) INTO NAME feature VALUE category
