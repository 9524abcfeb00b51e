WITH cells AS (
    FROM (SELECT dataset, passenger_id, age, ${amounts} FROM (${passengers}))
    UNPIVOT INCLUDE NULLS (v FOR name IN (age, ${amounts}))
),
moments AS (
    SELECT name, avg(v) AS mean, coalesce(nullif(stddev_pop(v), 0), 1) AS deviation
    FROM cells WHERE dataset = 'train' GROUP BY name
)
PIVOT (
    SELECT dataset, passenger_id, name, (v - mean) / deviation AS z
    FROM cells JOIN moments USING (name)
)
ON name IN (age, ${amounts}) USING first(z)
