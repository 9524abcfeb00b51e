-- Both archived feature tables in one, with NaN as null and every row numbered.
SELECT row_number() OVER () AS row_no, * REPLACE (
    ${known_measures},
    if(isnan(total_spending), NULL, total_spending) AS total_spending
)
FROM (
    SELECT 'train' AS dataset, * FROM archive_train_features
    UNION ALL BY NAME
    SELECT 'test' AS dataset, * FROM archive_test_features
)
