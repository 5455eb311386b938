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
)
SELECT
    user_id,
    first(author.screen_name ORDER BY created_at DESC, post_id DESC)
        FILTER (author.screen_name IS NOT NULL) AS screen_name,
    count(*) AS n_posts,
    count(reply_to) AS n_replies,
    len(list_distinct(flatten(list(lowered)))) AS n_tags,
    strftime(timezone('UTC', min(created_at)), '%Y-%m-%d %H:%M:%S') AS first_at,
    strftime(timezone('UTC', max(created_at)), '%Y-%m-%d %H:%M:%S') AS last_at
FROM firsts
GROUP BY user_id
