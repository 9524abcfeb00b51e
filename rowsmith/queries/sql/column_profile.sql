WITH cells AS (
    SELECT *, if(column_name IN ${measure_names}, TRY_CAST(v AS DOUBLE), NULL) AS number
    FROM (SELECT COLUMNS(*)::VARCHAR FROM (${passengers}))
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (dataset))))
)
SELECT dataset, column_name, count(*) - count(v) AS null_count,
       min(number) AS min_value, max(number) AS max_value
FROM cells WHERE (dataset, column_name) <> ('test', 'transported') GROUP BY ALL
