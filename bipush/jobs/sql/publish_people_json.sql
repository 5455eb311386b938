WITH members AS (
    SELECT file_name, line_no, member.key AS field_name, member.type, member.value
    FROM people_json, json_each(TRY_CAST(line AS JSON)) AS member
    WHERE json_type(TRY_CAST(line AS JSON)) = 'OBJECT'
), inferred AS (
    SELECT
        field_name,
        CASE
            WHEN bool_or(type IN ('ARRAY', 'OBJECT')) THEN 'Unsupported'
            WHEN bool_and(type = 'NULL') THEN 'String'
            WHEN bool_and(type IN ('NULL', 'BIGINT', 'UBIGINT')) THEN 'Int64'
            WHEN bool_and(type IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'Double'
            WHEN bool_and(type IN ('NULL', 'BOOLEAN')) THEN 'Boolean'
            ELSE 'String'
        END AS wire
    FROM members
    GROUP BY field_name
), typed AS (
    SELECT *, value ->> '$' AS text FROM members JOIN inferred USING (field_name)
)
SELECT
    max(text) FILTER (field_name = 'name' AND wire = 'String') AS name,
    max(TRY_CAST(text AS BIGINT)) FILTER (
        field_name = 'age' AND wire IN ('Int64', 'Double') AND TRY_CAST(text AS DOUBLE) % 1 = 0
    ) AS age,
    max(text) FILTER (field_name = 'score' AND wire IN ('Int64', 'Double'))::DOUBLE AS score,
    max(text) FILTER (field_name = 'active' AND wire = 'Boolean')::BOOLEAN AS active,
    max(text) FILTER (field_name = 'joined' AND wire = 'String') AS joined,
    max(text) FILTER (field_name = 'postcode' AND wire = 'String') AS postcode,
    max(text) FILTER (field_name = 'city' AND wire = 'String') AS city
FROM people_json
LEFT JOIN typed USING (file_name, line_no)
WHERE json_type(TRY_CAST(line AS JSON)) = 'OBJECT'
GROUP BY file_name, line_no
