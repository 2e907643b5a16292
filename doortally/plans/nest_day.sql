SELECT door_name, open_date, list({'hour': hour, 'visits_nb': visits_nb} ORDER BY hour) AS datas,
    count(*) = 12 AS complete
FROM {{ current_readings }}
GROUP BY door_name, open_date
