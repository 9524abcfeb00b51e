SELECT dataset, passenger_id, home_planet, cryo_sleep, destination, age, vip, ${amounts},
       cabin_deck, cabin_num, cabin_side
FROM (${cleaned})
