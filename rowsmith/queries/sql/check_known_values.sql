WITH ${archive},
known AS (
    FROM (
        SELECT dataset, passenger_id, cryo_sleep::DOUBLE AS cryo_sleep, vip::DOUBLE AS vip,
               ${known_measures}
        FROM raw
    ) UNPIVOT (was FOR name IN (COLUMNS(* EXCLUDE (dataset, passenger_id))))
)
SELECT dataset, name AS column_name, count(*) AS checked,
       count(*) FILTER (v IS DISTINCT FROM was) AS violations, violations = 0 AS passed
FROM cells JOIN known USING (dataset, passenger_id, name) GROUP BY dataset, name
