SELECT
    site,
    strftime(timezone('UTC', taken_at), '%Y-%m-%d %H:00:00') AS hour_start,
    count(*) AS n_readings,
    count(DISTINCT device_id) AS n_devices,
    count(*) FILTER (NOT is_online) AS n_offline,
    avg(power_w) FILTER (isfinite(power_w)) AS avg_power_w,
    max(power_w) FILTER (isfinite(power_w)) AS max_power_w
FROM readings
GROUP BY ALL
