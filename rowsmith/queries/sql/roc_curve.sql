WITH points AS (${thresholds})
SELECT model_name, split_name, point_no, threshold,
       alarms / nullif(negatives, 0) AS fpr, hits / nullif(positives, 0) AS tpr
FROM (
    FROM points
    UNION
    SELECT * REPLACE (0 AS point_no, NULL AS threshold, 0 AS hits, 0 AS alarms) FROM points
)
