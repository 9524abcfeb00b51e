-- The mean, over the true labels, of the precision at their own score.
SELECT model_name, split_name, count(*) FILTER (actual) AS positives,
       coalesce(avg(precision_there) FILTER (actual), 0) AS average_precision
FROM (
    SELECT *, avg(actual::INTEGER) OVER (PARTITION BY model_name, split_name ORDER BY score DESC)
                  AS precision_there
    FROM (${labelled_scores})
)
GROUP BY model_name, split_name
