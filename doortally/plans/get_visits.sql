SELECT request_id, door_name, date_text, status, response_code, message,
    CASE WHEN status = 'ok' THEN coalesce(datas, []) END AS datas
FROM {{ validated_requests }} LEFT JOIN {{ nest_day }} USING (door_name, open_date)
