WITH train AS (${train}),
observations AS (SELECT transported, age AS v FROM train),
measures AS (
    SELECT passenger_id, name, v, list_position(${measure_names}, name) AS ordinal
    FROM train UNPIVOT INCLUDE NULLS (v FOR name IN (age, ${amounts}))
)
SELECT 'sleep_share' AS statistic, category AS item, transported::VARCHAR AS versus,
       NULL::DOUBLE AS x, label_share AS result
FROM (${label_crosstabs}) WHERE factor = 'cryo_sleep'
UNION ALL
SELECT 'side_count', cabin_side, transported::VARCHAR, NULL, count(*)
FROM train WHERE cabin_side IS NOT NULL GROUP BY cabin_side, transported
UNION ALL
SELECT 'correlation', b.name, a.name, NULL, nullif(corr(a.v, b.v), 'NaN')
FROM measures a JOIN measures b ON a.passenger_id = b.passenger_id AND a.ordinal < b.ordinal
GROUP BY a.name, b.name
UNION ALL
SELECT 'age_density', point_no::VARCHAR, transported::VARCHAR, x, density FROM (${exact_density})
