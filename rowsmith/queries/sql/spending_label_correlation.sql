SELECT column_name, nullif(corr(v, transported::INTEGER), 'NaN') AS correlation
FROM (SELECT *, ${total_spending} AS total_spending FROM (${cleaned}) WHERE dataset = 'train')
UNPIVOT INCLUDE NULLS (v FOR column_name IN (${amounts}, total_spending))
GROUP BY column_name
