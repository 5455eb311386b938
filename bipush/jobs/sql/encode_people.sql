SELECT
    person_id,
    json_object(
        'name', name,
        'age', age,
        'birthday', strftime(birthday, '%Y-%m-%d %H:%M:%S'),
        'timestamp', strftime(timezone('UTC', recorded_at), '%Y-%m-%d %H:%M:%S')
    )::VARCHAR AS row_json
FROM people
