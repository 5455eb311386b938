SELECT
    post_id AS id,
    strftime(timezone('UTC', created_at), '%Y-%m-%d %H:%M:%S') AS created_at,
    text,
    author.screen_name
FROM posts
