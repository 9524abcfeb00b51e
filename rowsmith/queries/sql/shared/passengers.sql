-- Train and test in one table, with NaN as null.
SELECT * REPLACE (${known_measures})
FROM (
    SELECT 'train' AS dataset, * FROM train_passengers
    UNION ALL BY NAME
    SELECT 'test' AS dataset, * FROM test_passengers
)
