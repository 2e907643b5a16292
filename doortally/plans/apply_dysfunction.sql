SELECT door_name, open_date, hour, original_nb,
    if(scaled, original_nb * 0.1::DOUBLE, original_nb) AS visits_nb, if(scaled, 'dysfunction', 'ok') AS fault
FROM {{ planned_slots }}
