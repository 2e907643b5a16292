SELECT request_id, requested_at, door_name, date_text, status, message
FROM {{ validated_requests }}
WHERE status IN ('unknown_door', 'bad_date')
