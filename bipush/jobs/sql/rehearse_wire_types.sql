WITH described AS (
    SELECT 'people' AS table_name, row_number() OVER () AS column_no, column_name, column_type,
        (SELECT count(*) FROM people) AS n_rows
    FROM (DESCRIBE people)
    UNION ALL
    SELECT 'posts' AS table_name, row_number() OVER () AS column_no, column_name, column_type,
        (SELECT count(*) FROM posts) AS n_rows
    FROM (DESCRIBE posts)
    UNION ALL
    SELECT 'readings' AS table_name, row_number() OVER () AS column_no, column_name, column_type,
        (SELECT count(*) FROM readings) AS n_rows
    FROM (DESCRIBE readings)
), mapped AS (
    SELECT
        *,
        CASE
            WHEN column_type IN ('TINYINT', 'SMALLINT', 'INTEGER', 'BIGINT') THEN 'Int64'
            WHEN column_type SIMILAR TO 'FLOAT|DOUBLE|DECIMAL\(\d+,\d+\)' THEN 'Double'
            WHEN column_type = 'VARCHAR' THEN 'String'
            WHEN column_type = 'BOOLEAN' THEN 'Boolean'
            WHEN column_type IN ('DATE', 'TIMESTAMP', 'TIMESTAMP WITH TIME ZONE') THEN 'Datetime'
        END AS wire_type
    FROM described
)
SELECT
    table_name,
    column_no::INTEGER AS column_no,
    column_name,
    wire_type,
    bool_or(wire_type IS NULL) OVER (PARTITION BY table_name) AS refused,
    if(refused, 0, n_rows) AS rows_delivered
FROM mapped
