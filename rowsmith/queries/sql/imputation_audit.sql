WITH cells AS (
    FROM (
        SELECT dataset, group_id, cryo_sleep AS asleep,
               COLUMNS(* EXCLUDE (dataset, group_id, passenger_id, cabin, full_name, transported))
                   IS NULL
        FROM (${parsed})
    ) UNPIVOT (gap FOR column_name IN (COLUMNS(* EXCLUDE (dataset, group_id, asleep))))
),
staged AS (
    SELECT dataset, column_name,
           CASE WHEN NOT gap THEN 'known'
                WHEN asleep AND column_name IN
                    ('room_service', 'food_court', 'shopping_mall', 'spa', 'vr_deck') THEN 'rule'
                WHEN column_name IN ('home_planet', 'destination')
                    AND bool_or(NOT gap) OVER (PARTITION BY dataset, group_id, column_name)
                    THEN 'group'
                ELSE 'left' END AS stage
    FROM cells
),
learnable AS (SELECT column_name FROM staged WHERE dataset = 'train' AND stage <> 'left')
SELECT dataset, column_name,
       count(*) FILTER (stage <> 'known') AS missing,
       count(*) FILTER (stage = 'rule') AS by_rule,
       count(*) FILTER (stage = 'group') AS by_group,
       count(*) FILTER (stage = 'left' AND column_name IN (FROM learnable)) AS by_training,
       missing - by_rule - by_group - by_training AS unfilled
FROM staged GROUP BY dataset, column_name
