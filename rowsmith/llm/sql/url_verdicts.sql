WITH
    rules (rule_host, rule_path, rule_verdict) AS (
        VALUES
            ('net', '/', 'block'),
            ('example.net', '/en/', 'allow'),
            ('example.com', '/de/', 'block'),
            ('org', '/fr/', 'allow')
    ),
    -- Strict terms have no weight.
    vocabulary (terms, weight) AS (
        VALUES
            ('casino casinos cialis hentai porn porno viagra warez xxx', NULL),
            ('bets betting escorts jackpot keygen pills spam', 1.5),
            ('adult bet nude payday poker replica sex slots', 1.0),
            ('bonus buy cash cheap farm free loans win', 0.5)
    ),
    addresses AS (
        SELECT
            page_id,
            translate(
                regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                'abcdefghijklmnopqrstuvwxyz'
            ) AS host,
            regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages
    ),
    ruled AS (
        SELECT page_id, rule_host || rule_path AS rule, rule_verdict
        FROM addresses JOIN rules
            ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
        QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
    ),
    words AS (
        SELECT
            page_id,
            unnest(list_distinct(
                regexp_extract_all(lower(coalesce(try(url_decode(url)), url)), '\pL+')
            )) AS term
        FROM pages
    ),
    found AS (
        SELECT
            page_id,
            string_agg(term, ',' ORDER BY term) FILTER (weight IS NULL) AS strict_terms,
            string_agg(term, ',' ORDER BY term) FILTER (weight IS NOT NULL) AS soft_terms,
            sum(weight) AS soft_weight,
            bool_or(weight IS NULL) OR (count(weight) >= 2 AND sum(weight) >= 2) AS rejected
        FROM words
        JOIN (SELECT unnest(string_split(terms, ' ')) AS term, weight FROM vocabulary) USING (term)
        GROUP BY page_id
    )
SELECT
    page_id,
    host,
    path,
    rule,
    coalesce(rule_verdict, CASE WHEN rejected THEN 'block' ELSE 'allow' END) AS verdict,
    coalesce(strict_terms, '') AS strict_terms,
    coalesce(soft_terms, '') AS soft_terms,
    coalesce(soft_weight, 0)::DOUBLE AS soft_weight
FROM addresses LEFT JOIN ruled USING (page_id) LEFT JOIN found USING (page_id)
