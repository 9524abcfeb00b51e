SELECT transported, count(*) AS n_rows,
       round_even(1000 * count(*) / sum(count(*)) OVER (), 0) / 10 AS pct,
       (row_number() OVER (ORDER BY count(*) DESC, transported))::INTEGER AS place
FROM train_passengers GROUP BY transported
