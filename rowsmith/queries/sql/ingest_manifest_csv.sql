SELECT line_id, file_name, status, f[1] AS passenger_id, f[2] AS home_planet,
       trim(f[3])::BOOLEAN AS cryo_sleep, f[4] AS cabin, f[5] AS destination, f[6]::DOUBLE AS age,
       trim(f[7])::BOOLEAN AS vip, f[8]::DOUBLE AS room_service, f[9]::DOUBLE AS food_court,
       f[10]::DOUBLE AS shopping_mall, f[11]::DOUBLE AS spa, f[12]::DOUBLE AS vr_deck,
       f[13] AS full_name, trim(f[14])::BOOLEAN AS transported
FROM (SELECT * REPLACE (if(status = 'ok', f, NULL) AS f) FROM (${line_fields}))
WHERE status <> 'skipped'
