WITH verdicts AS (
    SELECT make_timestamp(epoch_us(changed_at))::DATE AS change_date,
           passenger_id IS NULL AS missing_id,
           age NOT BETWEEN 0 AND 120 AS age_range,
           least(${amounts}) < 0 AS negative_amount,
           cryo_sleep AND (least(${amounts}) < 0 OR greatest(${amounts}) > 0) AS sleeper_spending,
           home_planet NOT IN (SELECT category FROM known_categories WHERE feature = 'home_planet')
               OR destination NOT IN
                   (SELECT category FROM known_categories WHERE feature = 'destination')
               AS unknown_category
    FROM (${updates})
)
SELECT change_date, rule_name, count(*) AS checked, count(*) FILTER (broken) AS violations
FROM verdicts UNPIVOT INCLUDE NULLS (broken FOR rule_name IN (COLUMNS(* EXCLUDE (change_date))))
GROUP BY ALL
