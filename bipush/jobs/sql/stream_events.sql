SELECT
    event_id,
    strftime(ts, '%Y-%m-%d %H:%M:%S') AS ts,
    user_id,
    event_type,
    if(isfinite(value), value, NULL) AS value,
    props
FROM events
