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
), addressed AS (
    SELECT
        *,
        regexp_extract(url_path, '/datasets/([^/]+)/tables/[^/]+/rows$', 1) AS dataset_id,
        TRY(url_decode(replace(regexp_extract(url_path, '([^/]+)/rows$', 1), '+', ' '))) AS name
    FROM requests
), dated AS (
    SELECT
        *,
        max(sent_at) FILTER (http_method = 'DELETE') OVER (PARTITION BY dataset_id, name)
            AS cleared,
        adds_rows AND (cleared IS NULL OR sent_at > cleared) AS held
    FROM addressed
    WHERE accepted
)
SELECT
    dataset_id,
    name AS table_name,
    max(cleared) AS last_clear_at,
    max(sent_at) FILTER (adds_rows) AS last_load_at,
    count(*) FILTER (held) AS n_loads,
    coalesce(sum(len(objects)) FILTER (held), 0)::BIGINT AS n_rows,
    count(*) FILTER (held AND objects IS NULL) AS n_unreadable
FROM service_tables
LEFT JOIN dated USING (dataset_id, name)
GROUP BY dataset_id, name
