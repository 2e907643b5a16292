SELECT door_name, open_date, hour, original_nb,
    CASE WHEN broken THEN NULL WHEN scaled THEN original_nb * 0.1::DOUBLE ELSE original_nb END AS visits_nb,
    CASE WHEN broken THEN 'breakdown' WHEN scaled THEN 'dysfunction' ELSE 'ok' END AS fault
FROM {{ planned_slots }}
