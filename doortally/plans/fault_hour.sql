SELECT DISTINCT door_name, open_date, fault_hour FROM {{ current_readings }} JOIN {{ daily_draws }} USING (open_date)
