SELECT model_name, split_name, point_no, threshold, hits / (hits + alarms) AS precision_value,
       if(positives = 0, 0, hits / positives) AS recall_value
FROM (${thresholds})
