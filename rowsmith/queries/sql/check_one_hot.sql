WITH ${archive}
SELECT dataset, feature, min(total) AS min_sum, max(total) AS max_sum, count(*) AS checked,
       count(*) FILTER (total <> 1) AS violations, violations = 0 AS passed
FROM (${indicator_sums}) GROUP BY dataset, feature
