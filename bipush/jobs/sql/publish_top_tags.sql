-- DuckDB's lower lacks two of Unicode's default rules: the final sigma and the dotted capital I.
WITH tagged AS (
    SELECT
        *,
        [lower(replace(
            regexp_replace(entry.text, '(\pL)Σ($|\PL)', '\1ς\2', 'g'), 'İ', 'i' || chr(775)
        )) FOR entry IN hashtags] AS lowered
    FROM posts
), firsts AS (
    SELECT * FROM tagged
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at) = 1
), counted AS (
    SELECT
        strftime(timezone('UTC', created_at), '%Y-%m-%d 00:00:00') AS day_start,
        tag,
        count(*) AS n_posts,
        count(DISTINCT user_id) AS n_authors
    FROM firsts, unnest(list_distinct(lowered)) AS tags (tag)
    GROUP BY ALL
)
SELECT
    day_start,
    row_number() OVER (PARTITION BY day_start ORDER BY n_posts DESC, tag) AS place,
    tag,
    n_posts,
    n_authors
FROM counted
QUALIFY place <= 20
