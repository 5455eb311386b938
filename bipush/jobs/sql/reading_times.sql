SELECT
    reading_id,
    strftime(timezone('UTC', taken_at), '%Y-%m-%d %H:%M:%S') AS taken_utc,
    strftime(timezone('America/New_York', taken_at), '%Y-%m-%d %H:%M:%S') AS taken_zoned,
    strftime(wall_clock, '%Y-%m-%d %H:%M:%S') AS wall_clock,
    strftime(serviced_on, '%Y-%m-%d %H:%M:%S') AS serviced_on
FROM readings
