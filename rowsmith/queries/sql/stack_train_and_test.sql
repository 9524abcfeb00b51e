SELECT * EXCLUDE (cabin, full_name) REPLACE (
    cryo_sleep::INTEGER AS cryo_sleep, vip::INTEGER AS vip, transported::INTEGER AS transported
)
FROM (${passengers})
