WITH
    split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
    lines AS MATERIALIZED (
        SELECT
            *,
            row_number() OVER (ORDER BY doc_id, line_no) AS place,
            list_distinct(regexp_extract_all(lower(line), '[^ \t\r]+')) AS tokens
        FROM (SELECT doc_id, unnest(range(len(parts))) AS line_no, unnest(parts) AS line FROM split)
    ),
    postings AS (SELECT place, len(tokens) AS size, unnest(tokens) AS token FROM lines),
    repeated AS (
        SELECT later.place
        FROM postings later JOIN postings earlier
            ON later.token = earlier.token
            AND earlier.place < later.place
            AND 5 * least(later.size, earlier.size) >= 4 * greatest(later.size, earlier.size)
        GROUP BY later.place, earlier.place, later.size, earlier.size
        HAVING 5 * count(*) >= 4 * (later.size + earlier.size - count(*))
    ),
    judged AS (SELECT *, place IN (SELECT place FROM repeated) AS removed FROM lines)
SELECT
    doc_id,
    count(*) AS n_lines,
    count(*) FILTER (removed) AS n_removed,
    coalesce(string_agg(line_no, ',' ORDER BY line_no) FILTER (removed), '') AS removed_lines,
    coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT removed), '') AS text
FROM judged
GROUP BY doc_id
