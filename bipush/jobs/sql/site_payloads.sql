WITH numbered AS (
    SELECT
        site,
        reading_id,
        (row_number() OVER (PARTITION BY site ORDER BY reading_id) - 1) // 250 AS batch_no,
        json_object(
            'reading_id', reading_id,
            'device_id', device_id,
            'is_online', is_online,
            'taken_at', strftime(timezone('UTC', taken_at), '%Y-%m-%d %H:%M:%S')
        )::VARCHAR AS object
    FROM readings
)
SELECT
    site,
    batch_no,
    count(*) AS n_rows,
    min(reading_id) AS first_id,
    max(reading_id) AS last_id,
    '{"rows":[' || string_agg(object, ',' ORDER BY reading_id) || ']}' AS body
FROM numbered
GROUP BY site, batch_no
