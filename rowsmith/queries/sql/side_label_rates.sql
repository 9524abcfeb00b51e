SELECT cabin_side, transported, count(*) AS n_rows,
       round_even(10000 * count(*) / sum(count(*)) OVER (PARTITION BY cabin_side), 0) / 100
           AS rate_pct
FROM (${cleaned}) WHERE dataset = 'train' AND cabin_side IS NOT NULL
GROUP BY cabin_side, transported
