WITH objects AS (
    SELECT file_name, TRY_CAST(line AS JSON) AS object
    FROM people_json
    WHERE json_type(TRY_CAST(line AS JSON)) = 'OBJECT'
), typed AS (
    SELECT
        object,
        if(json_type(object, '$.name') = 'VARCHAR', object ->> '$.name', NULL) AS name,
        TRY_CAST(regexp_extract(object -> '$.age', '^-?[0-9]+$') AS BIGINT) AS age,
        TRY_CAST(regexp_extract(object -> '$.score', '^-?[0-9].*') AS DOUBLE) AS score,
        strftime(
            TRY_CAST(regexp_extract(object -> '$.joined', '^"(\d{4}-\d\d-\d\d)"$', 1) AS DATE),
            '%Y-%m-%d 00:00:00'
        ) AS joined,
        TRY_CAST(regexp_extract(object -> '$.postcode', '^-?[0-9]+$') AS BIGINT) AS postcode
    FROM objects
)
SELECT
    * EXCLUDE (object),
    list_sum([
        name IS NULL AND (object ->> '$.name') IS NOT NULL,
        age IS NULL AND (object ->> '$.age') IS NOT NULL,
        score IS NULL AND (object ->> '$.score') IS NOT NULL,
        joined IS NULL AND (object ->> '$.joined') IS NOT NULL,
        postcode IS NULL AND (object ->> '$.postcode') IS NOT NULL
    ]::INTEGER[])::BIGINT AS n_misfits
FROM typed
