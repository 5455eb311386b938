WITH requests AS (
    SELECT DISTINCT *, coalesce(status BETWEEN 200 AND 299, false) AS accepted FROM request_log
), failed AS (
    SELECT *, TRY_CAST(response_body AS JSON) -> '$.error.message' AS message
    FROM requests
    WHERE NOT accepted
)
SELECT
    status,
    CASE
        WHEN status IS NULL THEN 'no answer'
        WHEN response_body IS NULL OR response_body = '' THEN status_text
        WHEN starts_with(response_type, 'application/json') AND json_type(message) = 'VARCHAR'
            THEN message ->> '$'
        ELSE response_body
    END AS error_text,
    count(*) AS n_requests,
    count(DISTINCT run_id) AS n_runs,
    min(sent_at) AS first_at,
    max(sent_at) AS last_at
FROM failed
GROUP BY ALL
