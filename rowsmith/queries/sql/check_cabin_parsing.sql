WITH ${archive},
verdicts AS (
    SELECT dataset, unnest(['deck', 'number', 'side']) AS rule_name,
           unnest([
               upper(cabin_deck) = string_split(cabin, '/')[1],
               abs(${cabin_number} - cabin_num) <= 1e-8 + 1e-5 * abs(cabin_num)
                   OR (${cabin_number} IS NULL AND cabin_num IS NULL),
               upper(cabin_side) = string_split(cabin, '/')[3]
           ]) AS agrees
    FROM features JOIN (${decoded}) USING (row_no) JOIN raw USING (dataset, passenger_id)
    WHERE cabin IS NOT NULL
)
SELECT dataset, rule_name, count(*) AS checked, count(*) FILTER (agrees IS NOT TRUE) AS violations,
       violations = 0 AS passed
FROM verdicts GROUP BY dataset, rule_name
