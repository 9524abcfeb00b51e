WITH ranked AS (
    SELECT *, list_position(
        ['home_planet', 'destination', 'cabin_deck', 'cabin_side', 'age_group'], feature
    ) AS feature_no
    FROM (${raw_categories})
)
SELECT feature, category, (row_number() OVER (ORDER BY feature_no, category))::INTEGER AS ordinal,
       feature || '_' || category AS indicator_name,
       count(*) FILTER (dataset = 'train') AS train_rows,
       count(*) FILTER (dataset = 'test') AS test_rows
FROM ranked WHERE feature_no > 0 GROUP BY feature_no, feature, category
