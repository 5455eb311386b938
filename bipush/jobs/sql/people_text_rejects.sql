WITH fields AS (
    SELECT
        *,
        regexp_replace(split_part(line, ',', 2), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS age_text
    FROM people_lines
), parsed AS (
    SELECT *, if(age_text SIMILAR TO '[+-]?[0-9]+', TRY_CAST(age_text AS INTEGER), NULL) AS age
    FROM fields
)
SELECT
    file_name,
    line_no,
    line,
    CASE
        WHEN age_text = '' THEN 'no_age'
        WHEN age_text NOT SIMILAR TO '[+-]?[0-9]+' THEN 'not_integer'
        ELSE 'out_of_range'
    END AS reason
FROM parsed
WHERE age IS NULL
