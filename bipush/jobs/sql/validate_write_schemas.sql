WITH mapped AS (
    SELECT
        write_id,
        source_columns,
        len(source_columns) AS width,
        [CASE
            WHEN c.spark_type IN ('tinyint', 'smallint', 'int', 'bigint') THEN 'Int64'
            WHEN c.spark_type SIMILAR TO 'float|double|decimal\(\d+,\d+\)' THEN 'Double'
            WHEN c.spark_type SIMILAR TO 'string|(var)?char\(\d+\)' THEN 'String'
            WHEN c.spark_type = 'boolean' THEN 'Boolean'
            WHEN c.spark_type IN ('date', 'timestamp', 'timestamp_ntz') THEN 'Datetime'
        END FOR c IN source_columns] AS types
    FROM write_queue
)
SELECT
    write_id,
    width::INTEGER AS n_columns,
    (width - list_count(types))::INTEGER AS n_unsupported,
    (width - list_unique([c.name FOR c IN source_columns]))::INTEGER AS n_repeated,
    'Unsupported type ' || source_columns[list_position(types, NULL)].spark_type AS error,
    CASE WHEN list_count(types) = width
        THEN coalesce(list_aggregate(types, 'string_agg', ','), '')
    END AS wire_types
FROM mapped
