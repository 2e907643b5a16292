SELECT door_name, open_date, '{"responseCode":200,"responseMessage":'
    || to_json('Successfully fetched visits for the day ' || open_date || ' and the ' || door_name || ' door')
    || ',"sensor_visits":{"door_name":' || to_json(door_name) || ',"open_date":"' || open_date || '","datas":['
    || string_agg('{"hour":' || hour || ',"visits_nb":' || CASE fault
        WHEN 'ok' THEN visits_nb::BIGINT::VARCHAR WHEN 'dysfunction' THEN visits_nb::VARCHAR ELSE 'null'
    END || '}', ',' ORDER BY hour) || ']}}' AS body
FROM {{ sensor_readings_with_faults }}
GROUP BY door_name, open_date
