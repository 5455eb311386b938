-- DuckDB's lower lacks two of Unicode's default rules: the final sigma and the dotted capital I.
WITH tagged AS (
    SELECT
        *,
        [lower(replace(
            regexp_replace(entry.text, '(\pL)Σ($|\PL)', '\1ς\2', 'g'), 'İ', 'i' || chr(775)
        )) FOR entry IN hashtags] AS lowered
    FROM posts
)
SELECT row_number() OVER (ORDER BY count(*) DESC, tag) AS place, tag, count(*) AS n_messages
FROM tagged, unnest(list_distinct(lowered)) AS tags (tag)
GROUP BY tag
QUALIFY place <= 100
