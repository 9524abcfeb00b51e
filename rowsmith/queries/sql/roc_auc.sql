-- From the rank sum of the true labels, with tied scores sharing their mean rank.
SELECT model_name, split_name,
       count(*) FILTER (actual) AS positives, count(*) FILTER (NOT actual) AS negatives,
       (sum(mean_rank) FILTER (actual) - positives * (positives + 1) / 2)
           / nullif(positives * negatives, 0) AS auc
FROM (
    SELECT *, rank() OVER (PARTITION BY model_name, split_name ORDER BY score)
                  + (count(*) OVER (PARTITION BY model_name, split_name, score) - 1) / 2
                  AS mean_rank
    FROM (${labelled_scores})
)
GROUP BY model_name, split_name
