coalesce(room_service, if(cryo_sleep, 0, NULL)) AS room_service,
coalesce(food_court, if(cryo_sleep, 0, NULL)) AS food_court,
coalesce(shopping_mall, if(cryo_sleep, 0, NULL)) AS shopping_mall,
coalesce(spa, if(cryo_sleep, 0, NULL)) AS spa,
coalesce(vr_deck, if(cryo_sleep, 0, NULL)) AS vr_deck
