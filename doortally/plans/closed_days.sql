SELECT measurement_id, door_name, open_date, hour, isodow(open_date) < 7 AS is_open FROM measurements
