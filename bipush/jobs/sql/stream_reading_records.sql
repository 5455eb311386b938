SELECT
    reading_id,
    pulse_count,
    if(isfinite(power_w), power_w, NULL) AS power_w,
    note,
    is_online,
    strftime(timezone('UTC', taken_at), '%Y-%m-%d %H:%M:%S') AS taken_at,
    'reading_id:Int64,pulse_count:Int64,power_w:Double,note:String,is_online:Boolean,'
        || 'taken_at:Datetime' AS declared
FROM readings
