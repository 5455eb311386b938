WITH newest AS (
    SELECT *, count(*) OVER (PARTITION BY device_id) AS n_readings
    FROM readings
    QUALIFY 1 = row_number() OVER (
        PARTITION BY device_id ORDER BY taken_at DESC NULLS LAST, reading_id DESC
    )
)
SELECT
    device_id,
    n_readings,
    reading_id,
    is_online,
    if(isfinite(power_w), power_w, NULL) AS power_w,
    strftime(timezone('UTC', taken_at), '%Y-%m-%d %H:%M:%S') AS taken_at
FROM newest
