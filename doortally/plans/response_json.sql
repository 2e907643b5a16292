WITH entries AS (
    SELECT door_name, open_date, string_agg('{"hour":' || hour || ',"visits_nb":' || CASE
        WHEN visits_nb IS NULL THEN 'null'
        WHEN visits_nb = floor(visits_nb) THEN visits_nb::HUGEINT::VARCHAR
        ELSE visits_nb::VARCHAR
    END || '}', ',' ORDER BY hour) AS entries
    FROM {{ current_readings }}
    GROUP BY door_name, open_date
)
SELECT request_id, caller_id, status, '{"responseCode":' || response_code || CASE status
    WHEN 'ok' THEN ',"responseMessage":' || to_json(message)
        || ',"sensor_visits":{"door_name":' || to_json(door_name) || ',"open_date":' || to_json(date_text)
        || ',"datas":[' || coalesce(entries, '') || ']}}'
    ELSE ',"errorMessage":' || to_json(message) || '}'
END AS body
FROM {{ validated_requests }} LEFT JOIN entries USING (door_name, open_date)
