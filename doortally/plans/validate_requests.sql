SELECT request_id, status, response_code, message FROM {{ validated_requests }}
