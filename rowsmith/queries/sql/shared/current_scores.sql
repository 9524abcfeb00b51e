SELECT model_name, split_name, passenger_id, score, score > 0.5 AS predicted, transported AS actual
FROM score_log JOIN archive_passengers USING (passenger_id) WHERE NOT isnan(score)
QUALIFY row_number() OVER (
    PARTITION BY model_name, passenger_id ORDER BY scored_at DESC, score_id DESC
) = 1
