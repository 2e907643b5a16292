SELECT request_id, door_name, date_text, status, response_code, datas FROM {{ get_visits }}
