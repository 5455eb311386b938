WITH requests AS (
    SELECT DISTINCT *, coalesce(status BETWEEN 200 AND 299, false) AS accepted FROM request_log
), split AS (
    SELECT *, http_method || ' ' || regexp_replace(url_path, '^/groups/[^/]+', '') AS call
    FROM requests
), named AS (
    SELECT
        *,
        CASE
            WHEN http_method = 'GET' AND url_path = '/groups' THEN 'list_groups'
            WHEN call = 'GET /datasets' THEN 'list_datasets'
            WHEN call SIMILAR TO 'POST /datasets\?retentionPolicy=[^/]+' THEN 'create_dataset'
            WHEN call SIMILAR TO 'GET /datasets/[^/]+/tables' THEN 'list_tables'
            WHEN call SIMILAR TO 'PUT /datasets/[^/]+/tables/[^/]+' THEN 'update_schema'
            WHEN call SIMILAR TO 'POST /datasets/[^/]+/tables/[^/]+/rows' THEN 'add_rows'
            WHEN call SIMILAR TO 'DELETE /datasets/[^/]+/tables/[^/]+/rows' THEN 'clear_rows'
            ELSE 'other'
        END AS operation,
        if(operation = 'other', NULL, url_path) AS known_path,
        if(operation = 'other', NULL, string_split(call, '/')) AS parts
    FROM split
)
SELECT
    request_id,
    operation,
    nullif(regexp_extract(known_path, '^/groups/([^/]+)', 1), '') AS group_id,
    parts[3] AS dataset_id,
    CASE WHEN parts[5] SIMILAR TO '([^%]|%[0-9A-Fa-f]{2})+'
        THEN TRY(url_decode(replace(parts[5], '+', ' ')))
    END AS table_name,
    nullif(regexp_extract(parts[2], '(?s)=(.+)', 1), '') AS retention,
    accepted
FROM named
