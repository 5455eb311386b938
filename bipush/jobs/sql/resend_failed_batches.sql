WITH parsed AS (
    SELECT *, TRY_CAST(body AS JSON) -> '$.rows' AS listed
    FROM (SELECT DISTINCT * FROM request_log)
), requests AS (
    SELECT
        *,
        coalesce(status BETWEEN 200 AND 299, false) AS accepted,
        http_method = 'POST' AND ends_with(url_path, '/rows') AS adds_rows,
        CASE WHEN json_type(listed) = 'ARRAY' AND json_type(listed, '$[*]') <@ ['OBJECT']
            THEN json_extract(listed, '$[*]')
        END AS objects
    FROM parsed
), last_tries AS (
    SELECT *
    FROM requests
    WHERE adds_rows
    WINDOW batch AS (PARTITION BY run_id, task_no, batch_no)
    QUALIFY NOT bool_or(accepted) OVER batch
        AND row_number() OVER (batch ORDER BY sent_at DESC, request_id DESC) = 1
), judged AS (
    SELECT
        *,
        CASE
            WHEN status IN (400, 404) THEN 'rejected'
            WHEN EXISTS (
                SELECT 1
                FROM requests AS clear
                WHERE clear.accepted
                    AND clear.http_method = 'DELETE'
                    AND clear.sent_at > lost.sent_at
                    AND replace(clear.url_path, '+', '%20') = replace(lost.url_path, '+', '%20')
            ) THEN 'superseded'
            WHEN objects IS NULL THEN 'unreadable'
            ELSE 'resent'
        END AS action
    FROM last_tries AS lost
)
SELECT
    run_id,
    task_no,
    batch_no,
    request_id,
    action,
    if(action = 'resent', len(objects), 0) AS rows_resent,
    ceil(rows_resent / 10000)::BIGINT AS n_requests
FROM judged
