SELECT model_name, split_name, cell[1] AS actual, cell[2] AS predicted,
       count(*) FILTER (cell = outcome) AS n_rows
FROM (
    SELECT model_name, split_name, [actual, predicted] AS outcome,
           unnest([[false, false], [false, true], [true, false], [true, true]]) AS cell
    FROM (${labelled_scores})
)
GROUP BY model_name, split_name, cell
