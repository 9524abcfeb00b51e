WITH counts AS (
    SELECT feature AS factor, category, transported, count(*) AS n
    FROM (${raw_categories}) WHERE dataset = 'train' GROUP BY ALL
)
SELECT factor, category, transported, coalesce(n, 0) AS n_rows, n_rows / total AS label_share
FROM (SELECT factor, category, sum(n) AS total FROM counts GROUP BY ALL)
JOIN (SELECT DISTINCT factor, transported FROM counts) USING (factor)
LEFT JOIN counts USING (factor, category, transported)
