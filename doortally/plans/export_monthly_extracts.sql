SELECT door_name, open_date, hour, visits_nb, store_id, store_name, territory
FROM {{ current_readings }} LEFT JOIN doors USING (door_name) LEFT JOIN stores USING (store_id)
