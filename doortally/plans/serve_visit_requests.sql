SELECT request_id, (body ->> '$.responseCode')::INT AS response_code, body FROM {{ response_json }}
