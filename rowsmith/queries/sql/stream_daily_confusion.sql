SELECT model_name, make_timestamp(epoch_us(scored_at))::DATE AS score_date,
       count(*) FILTER (score > 0.5 AND transported) AS true_pos,
       count(*) FILTER (score > 0.5 AND NOT transported) AS false_pos,
       count(*) FILTER (score <= 0.5 AND NOT transported) AS true_neg,
       count(*) FILTER (score <= 0.5 AND transported) AS false_neg,
       (true_pos + true_neg) / count(*) AS accuracy
FROM (SELECT DISTINCT * FROM score_log) JOIN archive_passengers USING (passenger_id)
WHERE NOT isnan(score) AND transported IS NOT NULL GROUP BY model_name, score_date
