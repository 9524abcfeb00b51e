if(isnan(age), NULL, age) AS age,
if(isnan(room_service), NULL, room_service) AS room_service,
if(isnan(food_court), NULL, food_court) AS food_court,
if(isnan(shopping_mall), NULL, shopping_mall) AS shopping_mall,
if(isnan(spa), NULL, spa) AS spa,
if(isnan(vr_deck), NULL, vr_deck) AS vr_deck
