SELECT if(transported IS NULL, 'test', 'train') AS dataset,
       * EXCLUDE (cabin, full_name) REPLACE (${known_measures})
FROM archive_passengers
