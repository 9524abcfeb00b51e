WITH ${archive}
SELECT name AS feature_name, corr(v, transported::INTEGER) AS correlation,
       (row_number() OVER (ORDER BY round(abs(correlation), 9) DESC, name))::INTEGER AS place
FROM cells WHERE dataset = 'train' GROUP BY name HAVING NOT isnan(correlation) QUALIFY place <= 15
