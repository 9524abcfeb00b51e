WITH members AS (
    ${train}
    UNION ALL BY NAME
    SELECT *, 'merged' AS dataset, split_part(passenger_id, '_', 1) AS group_id
    FROM (${merge_manifest_updates})
),
filled AS (${filled_from_context}),
training AS (SELECT * FROM filled WHERE dataset = 'train')
SELECT passenger_id, group_id, group_size, home_planet, destination, age,
       ${total_spending} AS total_spending
FROM (SELECT * REPLACE (${training_fills}) FROM filled WHERE dataset = 'merged')
WHERE group_id IN (SELECT split_part(passenger_id, '_', 1) FROM manifest_updates)
