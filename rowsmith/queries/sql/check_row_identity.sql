WITH ${archive}
SELECT dataset, count(is_raw) AS raw_ids, count(*) - count(copies) AS missing_ids,
       count(*) - count(is_raw) AS extra_ids, count(*) FILTER (copies > 1) AS repeated_ids,
       missing_ids + extra_ids AS violations, violations = 0 AS passed
FROM (SELECT dataset, passenger_id, true AS is_raw FROM raw)
FULL JOIN (SELECT dataset, passenger_id, count(*) AS copies FROM features GROUP BY ALL)
    USING (dataset, passenger_id)
GROUP BY dataset
