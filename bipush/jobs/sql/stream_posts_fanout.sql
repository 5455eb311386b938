SELECT
    'Tweets' AS table_name,
    post_id AS id,
    strftime(timezone('UTC', created_at), '%Y-%m-%d %H:%M:%S') AS created_at,
    text,
    NULL::VARCHAR AS tag,
    author.screen_name
FROM posts
UNION ALL
SELECT 'HashTags', post_id, NULL, NULL, entry.text, author.screen_name
FROM posts, unnest(hashtags) AS entries (entry)
