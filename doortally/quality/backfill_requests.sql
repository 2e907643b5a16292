SELECT door_name, open_date::VARCHAR AS date_text, list(hour ORDER BY hour) AS missing_hours,
    if(count(*) = 12, 'absent', 'partial') AS reason
FROM {{ slot_grid }}
WHERE NOT present
GROUP BY door_name, open_date
