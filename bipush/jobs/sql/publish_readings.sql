SELECT
    reading_id,
    device_id,
    site,
    rssi::BIGINT AS rssi,
    battery_mv::BIGINT AS battery_mv,
    uptime_s::BIGINT AS uptime_s,
    pulse_count,
    if(isfinite(temperature), temperature, NULL)::VARCHAR::DOUBLE AS temperature,
    if(isfinite(power_w), power_w, NULL) AS power_w,
    charge::VARCHAR::DOUBLE AS charge,
    lifetime_kwh::VARCHAR::DOUBLE AS lifetime_kwh,
    note,
    is_online,
    strftime(serviced_on, '%Y-%m-%d %H:%M:%S') AS serviced_on,
    strftime(timezone('UTC', taken_at), '%Y-%m-%d %H:%M:%S') AS taken_at,
    strftime(wall_clock, '%Y-%m-%d %H:%M:%S') AS wall_clock
FROM readings
