WITH gaps AS (
    SELECT 'train_passengers' AS table_name, passenger_id, ${null_cells} AS n FROM train_passengers
    UNION ALL
    SELECT 'test_passengers', passenger_id, ${null_cells} FROM test_passengers
    UNION ALL
    SELECT 'archive_passengers', passenger_id, ${null_cells} FROM archive_passengers
    UNION ALL
    SELECT 'archive_train_features', passenger_id, ${null_cells} FROM archive_train_features
    UNION ALL
    SELECT 'archive_test_features', passenger_id, ${null_cells} FROM archive_test_features
),
widths AS (
    SELECT table_name, count(*)::INTEGER AS n_columns FROM information_schema.columns GROUP BY ALL
)
SELECT table_name, count(*) AS n_rows, n_columns, count(DISTINCT passenger_id) AS distinct_ids,
       sum(n)::BIGINT AS null_cells
FROM gaps JOIN widths USING (table_name) GROUP BY ALL
