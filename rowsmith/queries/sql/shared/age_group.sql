CASE WHEN age < 0 THEN NULL WHEN age <= 5 THEN '0-5' WHEN age <= 12 THEN '6-12'
     WHEN age <= 18 THEN '13-18' WHEN age <= 35 THEN '19-35' WHEN age <= 55 THEN '36-55'
     WHEN age <= 120 THEN '55+' END
