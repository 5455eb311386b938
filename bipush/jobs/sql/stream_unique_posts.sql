WITH firsts AS (
    SELECT * FROM posts
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at) = 1
)
SELECT
    post_id,
    user_id,
    text,
    strftime(timezone('UTC', created_at), '%Y-%m-%d %H:%M:%S') AS created_at,
    strftime(timezone('UTC', received_at), '%Y-%m-%d %H:%M:%S') AS received_at
FROM firsts
