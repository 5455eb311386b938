SELECT
    post_id,
    strftime(timezone('UTC', created_at), '%Y-%m-%d %H:%M:%S') AS created_at,
    text,
    author.screen_name,
    author.followers::BIGINT AS followers,
    coalesce(len(hashtags), 0) AS n_tags,
    coalesce(list_aggregate([entry.text FOR entry IN hashtags], 'string_agg', ' '), '') AS tags
FROM posts
