SELECT * FROM (${current_scores}) WHERE actual IS NOT NULL
