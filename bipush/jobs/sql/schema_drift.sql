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
), targeted AS (
    SELECT write_id, source_columns, declared_columns
    FROM in_dataset
    JOIN service_tables ON dataset_id = found_id AND name = table_name
), written AS (
    SELECT
        write_id,
        c.name AS column_name,
        CASE
            WHEN c.spark_type IN ('tinyint', 'smallint', 'int', 'bigint') THEN 'Int64'
            WHEN c.spark_type SIMILAR TO 'float|double|decimal\(\d+,\d+\)' THEN 'Double'
            WHEN c.spark_type SIMILAR TO 'string|(var)?char\(\d+\)' THEN 'String'
            WHEN c.spark_type = 'boolean' THEN 'Boolean'
            WHEN c.spark_type IN ('date', 'timestamp', 'timestamp_ntz') THEN 'Datetime'
            ELSE 'Unsupported'
        END AS source_type
    FROM (
        SELECT write_id, unnest(source_columns) AS c, generate_subscripts(source_columns, 1) AS n
        FROM targeted
    )
    QUALIFY n = max(n) OVER (PARTITION BY write_id, c.name)
), declared AS (
    SELECT write_id, c.name AS column_name, c.data_type AS declared_type
    FROM (SELECT write_id, unnest(declared_columns) AS c FROM targeted)
)
SELECT
    write_id,
    column_name,
    CASE
        WHEN declared_type IS NULL THEN 'added'
        WHEN source_type IS NULL THEN 'missing'
        ELSE 'retyped'
    END AS change,
    source_type,
    declared_type
FROM written
FULL JOIN declared USING (write_id, column_name)
WHERE lower(source_type) IS DISTINCT FROM lower(declared_type)
