SELECT door_name, open_date, hour, original_nb,
    if(broken, NULL, original_nb) AS visits_nb, if(broken, 'breakdown', 'ok') AS fault
FROM {{ planned_slots }}
