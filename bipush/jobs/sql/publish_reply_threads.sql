WITH RECURSIVE firsts AS (
    SELECT * FROM posts
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at) = 1
), members AS (
    SELECT post_id AS root_id, post_id, user_id, created_at, 0::BIGINT AS steps
    FROM firsts
    WHERE reply_to IS NULL OR reply_to NOT IN (SELECT post_id FROM firsts)
    UNION ALL
    SELECT root_id, reply.post_id, reply.user_id, reply.created_at, steps + 1
    FROM members
    JOIN firsts AS reply ON reply.reply_to = members.post_id
)
SELECT
    root_id,
    count(*) AS n_posts,
    count(DISTINCT user_id) AS n_authors,
    max(steps) AS depth,
    strftime(timezone('UTC', max(created_at)), '%Y-%m-%d %H:%M:%S') AS last_at
FROM members
GROUP BY root_id
HAVING count(*) > 1
