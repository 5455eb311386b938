WITH judged (column_name, loss, reading_id, affected) AS (
    SELECT 'temperature', 'not_finite', reading_id,
        NOT isfinite(temperature)
    FROM readings
    UNION ALL
    SELECT 'power_w', 'not_finite', reading_id,
        NOT isfinite(power_w)
    FROM readings
    UNION ALL
    SELECT 'charge', 'precision', reading_id,
        length(trim(regexp_replace(charge::VARCHAR, '\D', '', 'g'), '0')) > 15
    FROM readings
    UNION ALL
    SELECT 'lifetime_kwh', 'precision', reading_id,
        length(trim(regexp_replace(lifetime_kwh::VARCHAR, '\D', '', 'g'), '0')) > 15
    FROM readings
    UNION ALL
    SELECT 'taken_at', 'fraction', reading_id,
        epoch_us(taken_at) % 1000000 <> 0
    FROM readings
    UNION ALL
    SELECT 'wall_clock', 'fraction', reading_id,
        epoch_us(wall_clock) % 1000000 <> 0
    FROM readings
)
SELECT
    column_name,
    loss,
    count(affected) AS n_values,
    count(*) FILTER (affected) AS n_affected,
    min(reading_id) FILTER (affected) AS example_id
FROM judged
GROUP BY ALL
