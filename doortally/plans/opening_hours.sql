SELECT measurement_id, door_name, open_date, hour FROM measurements WHERE hour BETWEEN 8 AND 19
