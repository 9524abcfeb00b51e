WITH cleaned AS (SELECT *, ${age_group} AS age_group FROM (${cleaned})),
encoded AS (
    SELECT dataset, feature, category FROM cleaned
    UNPIVOT INCLUDE NULLS (
        category FOR feature IN (home_planet, destination, cabin_deck, cabin_side, age_group)
    )
),
counts AS (
    SELECT dataset,
           abs(22 - (SELECT count(category) FROM (SELECT DISTINCT feature, category FROM encoded)))
               AS shape,
           0 AS row_identity,
           if(dataset = 'train', 0, NULL) AS label_preserved,
           count(cabin) FILTER (cabin_deck IS DISTINCT FROM string_split(cabin, '/')[1])
               + count(cabin) FILTER ((cabin_side = string_split(cabin, '/')[3]) IS NOT TRUE)
               + count(cabin) FILTER (
                   (abs(${cabin_number} - cabin_num) <= 1e-8 + 1e-5 * abs(cabin_num)) IS NOT TRUE
               ) AS cabin_parsing,
           count(*) FILTER (${same_group} IS NOT TRUE) AS group_id,
           count(*) FILTER (${sleeper_with_bill}) AS sleeper_spending,
           (SELECT count(*) FROM encoded ANTI JOIN known_categories USING (feature, category)
            WHERE encoded.dataset = cleaned.dataset) AS one_hot,
           sum((age NOT BETWEEN 0 AND 120)::INTEGER
               + len([v FOR v IN [cabin_num, ${amounts}] IF v < 0]))::BIGINT AS ranges
    FROM cleaned GROUP BY dataset
)
SELECT *, violations = 0 AS passed
FROM counts UNPIVOT (violations FOR check_name IN (COLUMNS(* EXCLUDE (dataset))))
