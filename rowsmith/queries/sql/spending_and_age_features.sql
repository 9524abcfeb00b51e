SELECT passenger_id, ${total_spending} AS total_spending, total_spending > 0 AS has_spent,
       coalesce(age <= 5, false) AS is_child, ${age_group} AS age_group
FROM (${train})
