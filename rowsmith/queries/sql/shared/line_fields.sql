-- Each distinct manifest line with its status, and its fields as the list f.
WITH split AS (
    SELECT *, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1) AS quoted
    FROM (SELECT DISTINCT * FROM manifest_lines)
),
fields AS (
    SELECT *, [
        if(t IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None'), NULL, t)
        FOR t IN [if(q[1] = '"', replace(q[2:-2], '""', '"'), q) FOR q IN quoted]
    ] AS f
    FROM split
)
SELECT line_id, file_name, f,
       CASE WHEN line_no = 1 OR coalesce(line_text, '') = '' THEN 'skipped'
            WHEN len(quoted) <> 14 OR array_to_string(quoted, ',') <> line_text THEN 'malformed'
            WHEN list_bool_or(
                [lower(trim(t)) NOT IN ('true', 'false') FOR t IN [f[3], f[7], f[14]]]
                || [NOT regexp_full_match(t, ${decimal_pattern}) FOR t IN [f[6]] || f[8:12]]
            ) THEN 'bad_value'
            WHEN f[1] IS NULL THEN 'missing_id'
            ELSE 'ok' END AS status
FROM fields
