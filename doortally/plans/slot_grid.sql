SELECT door_name, open_date, hour, if(healthy IS NULL, 0, visits_nb) AS visits_nb, healthy IS NOT NULL AS present
FROM (SELECT *, unnest(range(8, 20))::INT AS hour FROM {{ expected_door_days }})
LEFT JOIN {{ current_readings }} USING (door_name, open_date, hour)
