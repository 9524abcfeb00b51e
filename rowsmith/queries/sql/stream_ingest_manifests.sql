SELECT file_name,
       count(*) FILTER (status = 'skipped') AS skipped,
       count(*) FILTER (status = 'malformed') AS malformed,
       count(*) FILTER (status = 'bad_value') AS bad_value,
       count(*) FILTER (status = 'missing_id') AS missing_id,
       count(*) FILTER (status = 'ok') AS accepted
FROM (${line_fields}) GROUP BY file_name
