SELECT row_no, dataset, name,
       CASE WHEN name = 'age' THEN v NOT BETWEEN 0 AND 120
            WHEN feature <> '' OR name IN ('cryo_sleep', 'vip') THEN v IS NULL OR v NOT IN (0, 1)
            ELSE v < 0 END AS broken
FROM cells WHERE name NOT IN ('group_size', 'is_alone', 'total_spending', 'has_spent', 'is_child')
