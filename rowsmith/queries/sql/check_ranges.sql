WITH ${archive}
SELECT dataset, name AS column_name, count(*) AS checked, count(*) FILTER (broken) AS violations,
       violations = 0 AS passed
FROM (${range_verdicts}) GROUP BY dataset, name
