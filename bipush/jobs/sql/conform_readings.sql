SELECT
    reading_id,
    device_id,
    site,
    rssi::BIGINT AS rssi,
    battery_mv::BIGINT AS battery_mv,
    uptime_s::BIGINT AS uptime_s,
    pulse_count,
    temperature::VARCHAR::DOUBLE AS temperature,
    power_w,
    charge::VARCHAR::DOUBLE AS charge,
    lifetime_kwh::VARCHAR::DOUBLE AS lifetime_kwh,
    note,
    is_online,
    serviced_on,
    taken_at,
    wall_clock
FROM readings
