(coalesce(room_service, 0) + coalesce(food_court, 0) + coalesce(shopping_mall, 0)
    + coalesce(spa, 0) + coalesce(vr_deck, 0))
