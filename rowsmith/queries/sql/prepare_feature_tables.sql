WITH cleaned AS (SELECT *, ${age_group} AS age_group FROM (${cleaned})),
vocabulary AS (
    SELECT list_sort(list_distinct(list(home_planet))) AS planets,
           list_sort(list_distinct(list(destination))) AS destinations,
           list_sort(list_distinct(list(cabin_deck))) AS decks,
           list_sort(list_distinct(list(cabin_side))) AS sides,
           list_sort(list_distinct(list(age_group))) AS age_groups
    FROM cleaned
)
SELECT dataset, passenger_id, cryo_sleep::INTEGER AS cryo_sleep, age, vip::INTEGER AS vip,
       ${amounts}, transported, cabin_num, group_id, group_size,
       (group_size = 1)::INTEGER AS is_alone,
       ${total_spending} AS total_spending,
       (total_spending > 0)::INTEGER AS has_spent,
       (age <= 5)::INTEGER AS is_child,
       array_to_string(
           [if(v = home_planet, '1', '0') FOR v IN known.planets]
           || [if(v = destination, '1', '0') FOR v IN known.destinations]
           || [if(v = cabin_deck, '1', '0') FOR v IN known.decks]
           || [if(v = cabin_side, '1', '0') FOR v IN known.sides]
           || [if(v = age_group, '1', '0') FOR v IN known.age_groups],
           ''
       ) AS indicator_bits
FROM (SELECT *, (SELECT vocabulary FROM vocabulary) AS known FROM cleaned)
