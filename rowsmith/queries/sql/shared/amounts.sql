room_service, food_court, shopping_mall, spa, vr_deck
