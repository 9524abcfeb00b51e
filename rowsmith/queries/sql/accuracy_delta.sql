WITH hits AS (SELECT *, (predicted = actual)::INTEGER AS hit FROM (${labelled_scores}))
SELECT m.model_name, m.split_name, avg(m.hit) AS accuracy, accuracy - 0.7395 AS gain_over_record,
       count(b.hit) AS shared_rows, avg(m.hit - b.hit) AS gain_over_baseline
FROM hits m LEFT JOIN hits b ON b.passenger_id = m.passenger_id AND b.model_name = 'linear_v1'
GROUP BY m.model_name, m.split_name
