SELECT dataset, count(*) FILTER (cryo_sleep = 1) AS checked,
       count(*) FILTER (${sleeper_with_bill}) AS violations, violations = 0 AS passed
FROM (${features}) GROUP BY dataset
