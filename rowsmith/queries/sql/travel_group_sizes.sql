SELECT dataset, passenger_id, group_id,
       count(*) OVER (PARTITION BY dataset, group_id) AS group_size, group_size = 1 AS is_alone
FROM (${parsed})
