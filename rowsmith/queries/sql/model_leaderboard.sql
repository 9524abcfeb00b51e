SELECT model_name, split_name, n_rows, accuracy, coalesce(precision_value, 0) AS precision_value,
       coalesce(recall_value, 0) AS recall_value, coalesce(f1, 0) AS f1, auc,
       (row_number() OVER (PARTITION BY split_name ORDER BY accuracy DESC, model_name))::INTEGER
           AS place
FROM (${accuracy_by_split})
JOIN (${roc_auc}) USING (model_name, split_name)
LEFT JOIN (FROM (${classification_report}) WHERE report_line = 'true')
    USING (model_name, split_name)
