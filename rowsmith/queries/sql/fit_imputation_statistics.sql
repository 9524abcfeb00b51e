WITH members AS (${train}),
filled AS (${filled_from_context}),
numbers AS (
    FROM (SELECT age, ${amounts}, cabin_num, group_size::DOUBLE AS group_size FROM filled)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
),
categories AS (
    FROM (
        SELECT home_planet, destination, cabin_deck, cabin_side,
               cryo_sleep::VARCHAR AS cryo_sleep, vip::VARCHAR AS vip
        FROM filled
    ) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, median(v) AS median_value, NULL AS mode_value, count(v) AS known_rows
FROM numbers GROUP BY column_name
UNION ALL
SELECT column_name, NULL, first(v ORDER BY n DESC, v), sum(n)::BIGINT
FROM (SELECT column_name, v, count(v) AS n FROM categories GROUP BY ALL) GROUP BY column_name
