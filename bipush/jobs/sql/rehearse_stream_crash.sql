-- The restart passes over the table that has the interrupted batch, so no row is repeated.
SELECT 'Tweets' AS table_name, post_id AS id, NULL::VARCHAR AS tag, count(*) AS copies
FROM posts
GROUP BY post_id
UNION ALL
SELECT 'HashTags', post_id, entry.text, count(*)
FROM posts, unnest(hashtags) AS entries (entry)
GROUP BY post_id, entry.text
