SELECT column_name, count(v) FILTER (NOT isnan(v)) AS known_rows,
       median(v) FILTER (NOT isnan(v)) AS median_value
FROM lineitem
UNPIVOT INCLUDE NULLS (v FOR column_name IN (l_quantity, l_extendedprice, l_discount, l_tax))
GROUP BY column_name
