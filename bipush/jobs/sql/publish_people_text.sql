WITH fields AS (
    SELECT
        *,
        regexp_replace(split_part(line, ',', 2), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS age_text
    FROM people_lines
), parsed AS (
    SELECT *, if(age_text SIMILAR TO '[+-]?[0-9]+', TRY_CAST(age_text AS INTEGER), NULL) AS age
    FROM fields
)
SELECT split_part(line, ',', 1) AS name, age::BIGINT AS age FROM parsed WHERE age IS NOT NULL
