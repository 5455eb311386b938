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
), sent AS (
    SELECT request_id, dataset_id, name AS table_name, declared_columns, unnest(objects) AS object
    FROM addressed
    JOIN service_tables USING (dataset_id, name)
    WHERE adds_rows
), cells AS (
    SELECT *, object -> ('/' || replace(replace(c.name, '~', '~0'), '/', '~1')) AS value
    FROM (SELECT * EXCLUDE (declared_columns), unnest(declared_columns) AS c FROM sent)
), findings AS (
    SELECT request_id, dataset_id, table_name, key AS column_name, 'undeclared' AS problem
    FROM (SELECT *, unnest(list_distinct(json_keys(object))) AS key FROM sent)
    WHERE NOT list_contains([c.name FOR c IN declared_columns], key)
    UNION ALL
    SELECT request_id, dataset_id, table_name, c.name, if(value IS NULL, 'missing', 'wrong_type')
    FROM cells
    WHERE value IS NULL OR json_type(value) <> 'NULL' AND NOT CASE lower(c.data_type)
        WHEN 'int64' THEN TRY_CAST(regexp_extract(value, '^-?[0-9]+$') AS BIGINT) IS NOT NULL
        WHEN 'double' THEN json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        WHEN 'string' THEN json_type(value) = 'VARCHAR'
        WHEN 'boolean' THEN json_type(value) = 'BOOLEAN'
        ELSE try_strptime(
            regexp_extract(value, '^"(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d)"$', 1), '%Y-%m-%d %H:%M:%S'
        ) IS NOT NULL
    END
)
SELECT
    dataset_id,
    table_name,
    column_name,
    problem,
    count(*) AS n_rows,
    count(DISTINCT request_id) AS n_requests
FROM findings
GROUP BY ALL
