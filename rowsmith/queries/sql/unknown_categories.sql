SELECT dataset, feature, category, count(*) AS n_rows
FROM (${raw_categories}) ANTI JOIN known_categories USING (feature, category)
WHERE feature IN ('home_planet', 'destination', 'cabin_deck', 'cabin_side') GROUP BY ALL
