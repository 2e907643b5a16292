SELECT later.door_name, later.open_date, min(earlier.open_date) AS source_date, later.visits
FROM {{ full_days }} later JOIN {{ full_days }} earlier USING (door_name, counts)
WHERE earlier.open_date < later.open_date
GROUP BY later.door_name, later.open_date, later.visits
