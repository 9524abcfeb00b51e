SELECT 'train' AS dataset, (SELECT count(transported) FROM archive_passengers) AS raw_rows,
       count(*) AS checked,
       count(*) FILTER (f.transported IS DISTINCT FROM r.transported) AS violations,
       violations = 0 AS passed
FROM archive_train_features f JOIN archive_passengers r USING (passenger_id)
WHERE r.transported IS NOT NULL
