-- The current readings, and whether each kind of fault hits them.
SELECT door_name, open_date, hour, visits_nb AS original_nb,
    coalesce(hour = fault_hour AND visits_nb IS NOT NULL AND is_dysfunction, false) AS scaled,
    coalesce(hour = fault_hour AND visits_nb IS NOT NULL AND is_breakdown, false) AS broken
FROM {{ current_readings }} LEFT JOIN {{ fault_days }} USING (door_name, open_date)
