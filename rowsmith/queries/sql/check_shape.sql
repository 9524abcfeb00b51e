WITH sizes AS (
    SELECT *, split_part(table_name, '_', 2) AS dataset,
           (SELECT count(*) FROM archive_passengers
            WHERE (transported IS NULL) = (dataset = 'test')) AS raw_rows,
           (SELECT list(column_name) FROM (DESCRIBE archive_train_features)
            WHERE column_name <> 'transported')
               <> (SELECT list(column_name) FROM (DESCRIBE archive_test_features)) AS misaligned
    FROM (${table_summary}) WHERE table_name LIKE '%features'
)
SELECT *, abs(actual - expected) AS violations, violations = 0 AS passed
FROM (
    SELECT dataset,
           unnest(['row_count', 'column_count', 'null_cells', 'column_order']) AS rule_name,
           unnest([raw_rows, if(dataset = 'train', 39, 38), 0, 0]) AS expected,
           unnest([n_rows, n_columns, null_cells, misaligned::BIGINT]) AS actual
    FROM sizes
)
