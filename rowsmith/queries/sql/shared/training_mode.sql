FROM training WHERE v IS NOT NULL GROUP BY v ORDER BY count(*) DESC, v LIMIT 1
