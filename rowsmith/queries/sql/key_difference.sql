WITH ${archive}
SELECT dataset, passenger_id, 'missing' AS difference
FROM raw ANTI JOIN features USING (dataset, passenger_id)
UNION
SELECT dataset, passenger_id, 'extra' FROM features ANTI JOIN raw USING (dataset, passenger_id)
