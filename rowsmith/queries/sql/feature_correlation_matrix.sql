WITH ${archive},
placed AS (FROM cells JOIN ordinals USING (name) WHERE dataset = 'train')
SELECT a.name AS feature_a, b.name AS feature_b, count(a.v + b.v) AS n_rows,
       nullif(corr(a.v, b.v), 'NaN') AS correlation
FROM placed a JOIN placed b ON a.row_no = b.row_no AND a.ordinal < b.ordinal GROUP BY ALL
