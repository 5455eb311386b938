WITH in_group AS (
    SELECT
        *,
        (SELECT arg_min(group_id, list_pos) FROM service_groups WHERE name = group_name) AS space
    FROM write_queue
), in_dataset AS (
    SELECT
        *,
        (
            SELECT arg_min(dataset_id, list_pos)
            FROM service_datasets
            WHERE name = dataset_name AND if(group_name IS NULL, group_id IS NULL, group_id = space)
        ) AS found_id
    FROM in_group
), judged AS (
    SELECT
        write_id,
        found_id,
        TRY_CAST(regexp_extract(coalesce(batch_size, '10000'), '^[+-]?[0-9]+$') AS INTEGER) AS size,
        CASE
            WHEN dataset_name IS NULL THEN 'no_dataset_option'
            WHEN table_name IS NULL THEN 'no_table_option'
            WHEN size IS NULL OR size < 1 THEN 'bad_batch_size'
            WHEN group_name IS NOT NULL AND space IS NULL THEN 'group_not_found'
            WHEN found_id IS NULL THEN 'create'
            WHEN save_mode IS NULL OR save_mode = 'errorifexists' THEN 'already_exists'
            WHEN name IS NULL THEN 'table_not_found'
            WHEN save_mode = 'overwrite' THEN 'overwrite'
            ELSE 'append'
        END AS outcome
    FROM in_dataset
    LEFT JOIN service_tables ON dataset_id = found_id AND name = table_name
)
SELECT
    write_id,
    outcome,
    if(outcome IN ('already_exists', 'table_not_found', 'overwrite', 'append'), found_id, NULL)
        AS dataset_id,
    if(outcome IN ('create', 'overwrite', 'append'), size, NULL)::BIGINT AS batch_rows
FROM judged
