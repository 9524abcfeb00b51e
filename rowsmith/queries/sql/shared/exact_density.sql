-- The kernel density per label of column v in "observations", summed over every single row.
WITH curves AS (
    SELECT transported, stddev_samp(v) * pow(count(v), -0.2) AS h, min(v) AS low, max(v) AS high
    FROM observations GROUP BY transported HAVING low < high
),
grid AS (
    SELECT *, low - 3 * h + point_no * (high - low + 6 * h) / 199 AS x
    FROM (SELECT *, unnest(range(200))::INTEGER AS point_no FROM curves)
)
SELECT transported, point_no, x,
       sum(exp(-0.5 * ((x - v) / h) ** 2) / h)
           / sqrt(2 * pi()) / (SELECT count(v) FROM observations) AS density
FROM grid JOIN observations USING (transported) GROUP BY transported, point_no, x
