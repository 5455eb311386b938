WITH named AS (
    SELECT group_name, count(*) AS n_rows, sum(age)::BIGINT AS ages FROM people GROUP BY ALL
), resolved AS (
    SELECT *, group_name IS NULL OR group_id IS NOT NULL AS known
    FROM named
    LEFT JOIN (
        SELECT name, arg_min(group_id, list_pos) AS group_id FROM service_groups GROUP BY name
    ) ON name = group_name
)
SELECT
    group_name,
    group_id,
    n_rows,
    if(known, n_rows, 0) AS rows_delivered,
    if(known, ages, 0) AS age_sum,
    if(known, NULL, 'group ' || group_name || ' not found') AS error
FROM resolved
