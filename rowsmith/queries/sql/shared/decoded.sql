PIVOT (
    SELECT row_no, feature,
           first(name[length(feature) + 2:] ORDER BY v DESC, name) FILTER (v IS NOT NULL) AS suffix
    FROM cells WHERE feature <> '' GROUP BY row_no, feature
) ON feature IN (home_planet, destination, cabin_deck, cabin_side, age_group) USING first(suffix)
