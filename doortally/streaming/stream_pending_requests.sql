SELECT request_id, caller_id, door_name, open_date, available_at,
    (epoch_us(available_at) - epoch_us(requested_at)) // 1000000 AS wait_seconds
FROM {{ validated_requests }}
JOIN (SELECT door_name, open_date, min(loaded_at) AS available_at FROM readings GROUP BY ALL)
    USING (door_name, open_date)
WHERE status = 'ok' AND available_at > requested_at AND available_at <= requested_at + INTERVAL 7 DAY
