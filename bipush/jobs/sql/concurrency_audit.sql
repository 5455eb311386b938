WITH flights AS (
    SELECT DISTINCT
        request_id,
        run_id,
        sent_at,
        epoch_us(sent_at) AS began,
        epoch_us(sent_at) + duration_ms::BIGINT * 1000 AS ended
    FROM request_log
    WHERE http_method = 'POST' AND ends_with(url_path, '/rows')
), loads AS (
    SELECT
        one.sent_at,
        1 + count(*) FILTER (other.request_id <> one.request_id) AS total,
        1 + count(*) FILTER (other.request_id <> one.request_id AND other.run_id = one.run_id)
            AS own
    FROM flights AS one
    LEFT JOIN flights AS other ON other.began <= one.began AND one.began < other.ended
    GROUP BY one.request_id, one.sent_at
)
SELECT
    timezone('UTC', date_trunc('hour', timezone('UTC', sent_at))) AS hour_start,
    count(*) AS n_requests,
    max(total) AS peak_load,
    max(own) AS peak_own_load,
    count(*) FILTER (total > 5) AS n_over_limit
FROM loads
GROUP BY ALL
