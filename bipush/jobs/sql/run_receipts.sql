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
), runs AS (
    SELECT
        run_id,
        count(*) AS n_requests,
        bool_or(accepted AND http_method = 'DELETE' AND ends_with(url_path, '/rows')) AS cleared,
        count(DISTINCT [task_no, batch_no]) FILTER (adds_rows) AS n_batches,
        n_batches - count(DISTINCT [task_no, batch_no]) FILTER (adds_rows AND accepted) AS n_lost,
        coalesce(sum(len(objects)) FILTER (adds_rows AND accepted), 0)::BIGINT AS rows_accepted,
        count(*) FILTER (adds_rows AND len(objects) > 10000) AS n_oversized
    FROM requests
    GROUP BY run_id
)
SELECT
    *,
    CASE
        WHEN n_batches = 0 THEN 'no_rows'
        WHEN n_lost = 0 THEN 'complete'
        WHEN n_lost = n_batches THEN 'failed'
        ELSE 'partial'
    END AS outcome
FROM runs
