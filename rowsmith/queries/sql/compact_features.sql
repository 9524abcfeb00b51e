SELECT passenger_id, age, coalesce(cryo_sleep, false)::INTEGER AS cryo_sleep,
       (age <= 5)::INTEGER AS is_toddler, ${total_spending} AS total_spend,
       if(string_split(cabin, '/')[-1] = 'S', 1, 0) AS side_s,
       (cabin IS NULL)::INTEGER AS side_unknown, transported::INTEGER AS transported
FROM (SELECT * REPLACE (coalesce(age, median(age) OVER ()) AS age) FROM (${train}))
