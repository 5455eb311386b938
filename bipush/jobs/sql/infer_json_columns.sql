WITH members AS (
    SELECT file_name, line_no, member.key AS field_name, member.type, member.value
    FROM people_json, json_each(TRY_CAST(line AS JSON)) AS member
    WHERE json_type(TRY_CAST(line AS JSON)) = 'OBJECT'
), inferred AS (
    SELECT
        file_name,
        field_name,
        count(*) AS n_present,
        count(*) FILTER (type <> 'NULL') AS n_filled,
        CASE
            WHEN bool_or(type IN ('ARRAY', 'OBJECT')) THEN 'Unsupported'
            WHEN bool_and(type = 'NULL') THEN 'String'
            WHEN bool_and(type IN ('NULL', 'BIGINT', 'UBIGINT')) THEN 'Int64'
            WHEN bool_and(type IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'Double'
            WHEN bool_and(type IN ('NULL', 'BOOLEAN')) THEN 'Boolean'
            ELSE 'String'
        END AS wire
    FROM members
    GROUP BY field_name, ROLLUP (file_name)
)
SELECT
    one.file_name,
    field_name,
    one.n_present,
    one.n_filled,
    one.wire AS file_type,
    overall.wire AS overall_type
FROM inferred AS one
JOIN inferred AS overall USING (field_name)
WHERE one.file_name IS NOT NULL AND overall.file_name IS NULL
