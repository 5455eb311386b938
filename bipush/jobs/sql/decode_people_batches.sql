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
), sent AS (
    SELECT request_id, generate_subscripts(objects, 1) AS row_no, unnest(objects) AS object
    FROM requests
    WHERE adds_rows AND accepted AND ends_with(url_path, '/tables/People/rows')
)
SELECT
    request_id,
    row_no::INTEGER AS row_no,
    if(json_type(object, '$.name') = 'VARCHAR', object ->> '$.name', NULL) AS name,
    TRY_CAST(regexp_extract(object -> '$.age', '^-?[0-9]+$') AS BIGINT) AS age,
    try_strptime(
        regexp_extract(object -> '$.birthday', '^"(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d)"$', 1),
        '%Y-%m-%d %H:%M:%S'
    )::DATE AS birthday,
    try_strptime(
        regexp_extract(object -> '$.timestamp', '^"(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d)"$', 1),
        '%Y-%m-%d %H:%M:%S'
    ) AT TIME ZONE 'UTC' AS recorded_at
FROM sent
