SELECT payload_id, reason, response_code, if(reason = 'error_response', error_message, NULL) AS error_message, value
FROM {{ parsed_payloads }}
WHERE reason IS NOT NULL
