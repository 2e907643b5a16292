SELECT door_name, start_date, start_hour, end_date, end_hour, slots,
    first_slot - 1 - lag(last_slot) OVER (PARTITION BY door_name ORDER BY first_slot) AS slots_since_previous
FROM {{ equal_runs }}
WHERE visits_nb IS NULL
