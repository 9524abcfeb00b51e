WITH ${archive}
SELECT dataset, count(*) AS checked, count(*) FILTER (${same_group} IS NOT TRUE) AS violations,
       violations = 0 AS passed
FROM features SEMI JOIN raw USING (dataset, passenger_id) GROUP BY dataset
