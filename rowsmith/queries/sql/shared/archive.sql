features AS MATERIALIZED (${features}),
cells AS (${feature_cells}),
raw AS (SELECT *, if(transported IS NULL, 'test', 'train') AS dataset FROM archive_passengers),
ordinals AS (
    SELECT column_name AS name, (row_number() OVER ())::INTEGER AS ordinal
    FROM (DESCRIBE archive_train_features)
)
