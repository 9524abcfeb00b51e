SELECT model_name, split_name, count(*) AS n_rows, count(*) FILTER (predicted = actual) AS correct,
       correct / n_rows AS accuracy
FROM (${labelled_scores}) GROUP BY model_name, split_name
