SELECT * EXCLUDE (update_id, changed_at, received_at), update_id
FROM (${updates}) WHERE passenger_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY passenger_id ORDER BY changed_at DESC, update_id DESC) = 1
