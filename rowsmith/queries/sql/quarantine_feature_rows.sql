WITH ${archive},
reasons AS (
    SELECT row_no, 'null_cell' AS reason FROM cells WHERE v IS NULL
    UNION
    SELECT row_no, 'null_cell' FROM features
    WHERE group_id IS NULL OR (dataset = 'train' AND transported IS NULL)
    UNION
    SELECT row_no, 'sleeper_spending' FROM features WHERE ${sleeper_with_bill}
    UNION
    SELECT row_no, 'one_hot' FROM (${indicator_sums}) WHERE total <> 1
    UNION
    SELECT row_no, 'out_of_range' FROM (${range_verdicts}) WHERE broken
)
SELECT dataset, passenger_id, reason, count(*) AS n_rows
FROM reasons JOIN features USING (row_no) GROUP BY ALL
