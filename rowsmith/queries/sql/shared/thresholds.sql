SELECT DISTINCT model_name, split_name, dense_rank() OVER downwards AS point_no, score AS threshold,
       count(*) FILTER (actual) OVER downwards AS hits,
       count(*) FILTER (NOT actual) OVER downwards AS alarms,
       count(*) FILTER (actual) OVER curve AS positives,
       count(*) FILTER (NOT actual) OVER curve AS negatives
FROM (${labelled_scores})
WINDOW curve AS (PARTITION BY model_name, split_name),
       downwards AS (PARTITION BY model_name, split_name ORDER BY score DESC)
