SELECT name, age::BIGINT AS age, birthday, recorded_at FROM people
