-- DuckDB's lower lacks two of Unicode's default rules: the final sigma and the dotted capital I.
WITH terms AS (
    SELECT
        [lower(replace(
            regexp_replace(word, '(\pL)Σ($|\PL)', '\1ς\2', 'g'), 'İ', 'i' || chr(775)
        )) FOR word IN regexp_extract_all(term, '[\pL\pM\p{Nd}_]+')] AS needed
    FROM (SELECT DISTINCT term FROM track_terms)
), messages AS (
    SELECT
        *,
        [lower(replace(
            regexp_replace(word, '(\pL)Σ($|\PL)', '\1ς\2', 'g'), 'İ', 'i' || chr(775)
        )) FOR word IN regexp_extract_all(text, '[\pL\pM\p{Nd}_]+')] AS words
    FROM posts
), counted AS (
    SELECT
        post_id,
        strftime(timezone('UTC', created_at), '%Y-%m-%d %H:%M:%S') AS created_at,
        text,
        (SELECT count(*) FROM terms WHERE len(needed) > 0 AND needed <@ words) AS n_terms
    FROM messages
)
SELECT * FROM counted WHERE n_terms > 0
