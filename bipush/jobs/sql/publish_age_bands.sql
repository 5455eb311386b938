SELECT
    CASE grouping(group_name, age_band)
        WHEN 0 THEN 'group_band' WHEN 1 THEN 'group' WHEN 2 THEN 'band' ELSE 'total'
    END AS grain,
    group_name,
    age_band,
    count(*) AS n_records,
    count(DISTINCT person_id) AS n_people
FROM (SELECT *, if(age BETWEEN 0 AND 119, age // 10 * 10, NULL)::BIGINT AS age_band FROM people)
GROUP BY CUBE (group_name, age_band)
HAVING count(*) > 0
