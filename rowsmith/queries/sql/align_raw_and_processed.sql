SELECT passenger_id,
       r.cryo_sleep AS cryo_sleep_raw, f.cryo_sleep AS cryo_sleep_proc,
       r.age AS age_raw, f.age AS age_proc,
       r.vip AS vip_raw, f.vip AS vip_proc,
       r.room_service AS room_service_raw, f.room_service AS room_service_proc,
       r.food_court AS food_court_raw, f.food_court AS food_court_proc,
       r.shopping_mall AS shopping_mall_raw, f.shopping_mall AS shopping_mall_proc,
       r.spa AS spa_raw, f.spa AS spa_proc,
       r.vr_deck AS vr_deck_raw, f.vr_deck AS vr_deck_proc,
       r.transported AS transported_raw, f.transported AS transported_proc
FROM (SELECT * REPLACE (${known_measures}) FROM archive_passengers) r
JOIN (SELECT * REPLACE (${known_measures}) FROM archive_train_features) f USING (passenger_id)
WHERE r.transported IS NOT NULL
