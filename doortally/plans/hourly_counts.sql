SELECT door_name, open_date, hour, count(*) AS visits_nb,
    isodow(open_date) < 7 AS is_open, hour BETWEEN 8 AND 19 AS in_hours
FROM {{ placed_passages }}
GROUP BY door_name, open_date, hour
