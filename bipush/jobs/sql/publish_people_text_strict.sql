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
    count(*) AS n_lines,
    if(count(age) = count(*), 'published', 'failed') AS outcome,
    min(line_no) FILTER (age IS NULL) AS first_bad_line,
    if(count(age) = count(*), count(*), 0) AS rows_delivered
FROM parsed
GROUP BY file_name
