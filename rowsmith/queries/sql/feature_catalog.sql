WITH ${archive}
SELECT name AS column_name, ordinal,
       CASE WHEN name IN ('cryo_sleep', 'vip', 'is_alone', 'has_spent', 'is_child') THEN 'flag'
            WHEN feature <> '' THEN 'indicator' ELSE 'numeric' END AS feature_role,
       count(*) - count(v) AS null_count, min(v) AS min_value, max(v) AS max_value
FROM cells JOIN ordinals USING (name) WHERE dataset = 'train' GROUP BY ALL
