WITH gaps AS (
    SELECT 'train' AS dataset, ${null_cells} AS n FROM archive_train_features
    UNION ALL
    SELECT 'test', ${null_cells} FROM archive_test_features
),
attempts AS (
    SELECT 'as_delivered' AS attempt, dataset, count(*) AS n_rows, sum(n)::BIGINT AS null_cells
    FROM gaps GROUP BY dataset
    UNION ALL
    SELECT 'complete_rows', dataset, count(*) FILTER (n = 0), 0 FROM gaps GROUP BY dataset
)
SELECT *, aligned AND sum(null_cells) OVER (PARTITION BY attempt) = 0 AS published,
       if(published, n_rows, 0) AS published_rows
FROM (
    SELECT *, (SELECT bool_and(passed) FROM (${check_shape}) WHERE rule_name = 'column_order')
                  AS aligned
    FROM attempts
)
