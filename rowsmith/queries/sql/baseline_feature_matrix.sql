WITH filled AS (${impute_from_training}),
layout AS (
    SELECT unnest(${measure_names}) AS feature_name, unnest(range(6)) AS feature_index
    UNION ALL
    SELECT feature || '_' || category, 5 + row_number() OVER (ORDER BY feature_no, category)
    FROM (
        SELECT DISTINCT feature, category,
               list_position(['home_planet', 'cryo_sleep', 'destination', 'vip'], feature)
                   AS feature_no
        FROM (${raw_categories}) WHERE dataset = 'train'
    ) WHERE feature_no > 0
),
cells AS (
    SELECT passenger_id, feature_name, feature_value
    FROM filled UNPIVOT (feature_value FOR feature_name IN (age, ${amounts}))
    UNION ALL
    SELECT passenger_id,
           unnest(['home_planet_' || home_planet, 'cryo_sleep_' || cryo_sleep,
                   'destination_' || destination, 'vip_' || vip]),
           1
    FROM filled
)
SELECT passenger_id, feature_index::INTEGER AS feature_index, feature_name, feature_value
FROM cells JOIN layout USING (feature_name) WHERE feature_value <> 0
