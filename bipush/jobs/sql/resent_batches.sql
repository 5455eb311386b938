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
), tries AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY run_id, task_no, batch_no ORDER BY sent_at, request_id) AS n
    FROM requests
    WHERE adds_rows AND accepted
)
SELECT
    run_id,
    task_no,
    batch_no,
    count(*) AS n_accepted,
    arg_min(request_id, n) AS first_request_id,
    arg_min(url_path, n) AS url_path,
    coalesce(sum(len(objects)) FILTER (n > 1), 0)::BIGINT AS surplus_rows
FROM tries
GROUP BY run_id, task_no, batch_no
HAVING count(*) > 1
