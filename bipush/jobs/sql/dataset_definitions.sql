WITH mapped AS (
    SELECT
        *,
        [c.name FOR c IN source_columns] AS names,
        [CASE
            WHEN c.spark_type IN ('tinyint', 'smallint', 'int', 'bigint') THEN 'Int64'
            WHEN c.spark_type SIMILAR TO 'float|double|decimal\(\d+,\d+\)' THEN 'Double'
            WHEN c.spark_type SIMILAR TO 'string|(var)?char\(\d+\)' THEN 'String'
            WHEN c.spark_type = 'boolean' THEN 'Boolean'
            WHEN c.spark_type IN ('date', 'timestamp', 'timestamp_ntz') THEN 'Datetime'
        END FOR c IN source_columns] AS types
    FROM write_queue
    WHERE dataset_name IS NOT NULL AND table_name IS NOT NULL
), earliest AS (
    SELECT *
    FROM mapped
    WHERE len(names) > 0 AND list_unique(names) = len(names) AND list_count(types) = len(names)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY group_name, dataset_name, table_name ORDER BY queued_at, write_id
    )
)
SELECT
    group_name,
    dataset_name,
    table_name,
    generate_subscripts(names, 1)::INTEGER AS column_no,
    unnest(names) AS column_name,
    unnest(types) AS data_type,
    write_id
FROM earliest
