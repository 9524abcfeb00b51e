-- One row per row of "features" and model input; "feature" is empty unless it is an indicator.
SELECT *, regexp_extract(name, '^(home_planet|destination|cabin_deck|cabin_side|age_group)_', 1)
              AS feature
FROM (
    SELECT row_no, dataset, passenger_id, transported,
           COLUMNS(* EXCLUDE (row_no, dataset, passenger_id, transported, group_id))::DOUBLE
    FROM features
) UNPIVOT INCLUDE NULLS (
    v FOR name IN (COLUMNS(* EXCLUDE (row_no, dataset, passenger_id, transported)))
)
