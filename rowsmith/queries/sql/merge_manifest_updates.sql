WITH winners AS (${stream_merge_updates})
SELECT *, if(passenger_id IN (SELECT passenger_id FROM test_passengers), 'updated', 'inserted')
              AS merge_action
FROM winners
UNION ALL
SELECT * REPLACE (${known_measures}), NULL, 'kept'
FROM test_passengers ANTI JOIN winners USING (passenger_id)
