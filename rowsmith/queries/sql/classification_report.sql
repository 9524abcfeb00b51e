WITH tallies AS (
    SELECT model_name, split_name, class,
           count(*) FILTER (actual = class AND predicted = class) AS hits,
           count(*) FILTER (predicted = class) AS guesses,
           count(*) FILTER (actual = class) AS support
    FROM (SELECT *, unnest([false, true]) AS class FROM (${labelled_scores})) GROUP BY ALL
),
classes AS (
    SELECT model_name, split_name, class::VARCHAR AS report_line,
           if(hits = 0, 0, hits / guesses) AS precision_value,
           if(hits = 0, 0, hits / support) AS recall_value,
           if(hits = 0, 0, 2 / (1 / precision_value + 1 / recall_value)) AS f1,
           support
    FROM tallies WHERE guesses + support > 0
)
FROM classes
UNION ALL
SELECT model_name, split_name, 'macro_avg', avg(precision_value), avg(recall_value), avg(f1),
       sum(support)::BIGINT
FROM classes GROUP BY model_name, split_name
UNION ALL
SELECT model_name, split_name, 'weighted_avg', weighted_avg(precision_value, support),
       weighted_avg(recall_value, support), weighted_avg(f1, support), sum(support)::BIGINT
FROM classes GROUP BY model_name, split_name
UNION ALL
SELECT model_name, split_name, 'accuracy', accuracy, accuracy, accuracy, n_rows
FROM (${accuracy_by_split})
