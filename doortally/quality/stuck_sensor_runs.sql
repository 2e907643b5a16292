SELECT door_name, start_date, start_hour, end_date, end_hour, slots, visits_nb
FROM {{ equal_runs }}
WHERE visits_nb != 0 AND slots >= 8
