SELECT dataset, check_name, sum(violations)::BIGINT AS violations, bool_and(passed) AS passed
FROM (
    SELECT 'shape' AS check_name, * FROM (${check_shape})
    UNION ALL BY NAME
    SELECT 'row_identity' AS check_name, * FROM (${check_row_identity})
    UNION ALL BY NAME
    SELECT 'label_preserved' AS check_name, * FROM (${check_label_preserved})
    UNION ALL BY NAME
    SELECT 'cabin_parsing' AS check_name, * FROM (${check_cabin_parsing})
    UNION ALL BY NAME
    SELECT 'group_id' AS check_name, * FROM (${check_group_id})
    UNION ALL BY NAME
    SELECT 'sleeper_spending' AS check_name, * FROM (${check_sleeper_spending})
    UNION ALL BY NAME
    SELECT 'one_hot' AS check_name, * FROM (${check_one_hot})
    UNION ALL BY NAME
    SELECT 'ranges' AS check_name, * FROM (${check_ranges})
)
GROUP BY dataset, check_name
