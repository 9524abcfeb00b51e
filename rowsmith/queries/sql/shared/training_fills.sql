-- Each gap takes the median or mode of the rows of "training".
coalesce(age, (SELECT median(age) FROM training)) AS age,
coalesce(room_service, (SELECT median(room_service) FROM training)) AS room_service,
coalesce(food_court, (SELECT median(food_court) FROM training)) AS food_court,
coalesce(shopping_mall, (SELECT median(shopping_mall) FROM training)) AS shopping_mall,
coalesce(spa, (SELECT median(spa) FROM training)) AS spa,
coalesce(vr_deck, (SELECT median(vr_deck) FROM training)) AS vr_deck,
coalesce(home_planet, (SELECT home_planet AS v ${training_mode})) AS home_planet,
coalesce(destination, (SELECT destination AS v ${training_mode})) AS destination,
coalesce(cryo_sleep, (SELECT cryo_sleep AS v ${training_mode})) AS cryo_sleep,
coalesce(vip, (SELECT vip AS v ${training_mode})) AS vip
