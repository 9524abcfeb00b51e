WITH verdicts AS (
    SELECT dataset,
           unnest(['total_spending', 'has_spent', 'is_child', 'is_alone', 'age_group']) AS feature,
           unnest([
               abs(total_spending - ${total_spending}) <= 1e-8 + 1e-9 * abs(${total_spending}),
               has_spent IS NOT DISTINCT FROM (total_spending > 0)::INTEGER,
               is_child = if(age <= 5, 1, 0),
               is_alone IS NOT DISTINCT FROM (group_size = 1)::INTEGER,
               [age_group_0_5, age_group_6_12, age_group_13_18,
                age_group_19_35, age_group_36_55, age_group_55_plus]
                   = [if(band = ${age_group}, 1, 0)
                      FOR band IN ['0-5', '6-12', '13-18', '19-35', '36-55', '55+']]
           ]) AS agrees
    FROM (${features})
)
SELECT dataset, feature, count(*) AS checked, count(*) FILTER (agrees IS NOT TRUE) AS violations,
       violations = 0 AS passed
FROM verdicts GROUP BY dataset, feature
