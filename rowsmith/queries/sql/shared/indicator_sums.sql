SELECT row_no, dataset, feature, coalesce(sum(v), 0)::BIGINT AS total
FROM cells WHERE feature <> '' GROUP BY ALL
