WITH ${archive}
SELECT passenger_id, home_planet, destination, cabin_deck, cabin_side, age_group
FROM features JOIN (${decoded}) USING (row_no) WHERE dataset = 'train'
