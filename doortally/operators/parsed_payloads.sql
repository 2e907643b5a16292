-- Every payload with its typed fields and the reason why it is unusable, if it is.
WITH documents AS (
    SELECT *, CASE WHEN json_valid(value) THEN value::JSON END AS doc FROM payloads
), fields AS (
    SELECT *,
        CASE WHEN json_type(doc, '$.responseCode') LIKE '%BIGINT'
            THEN try_cast(doc ->> '$.responseCode' AS INT) END AS response_code,
        CASE WHEN json_type(doc, '$.errorMessage') = 'VARCHAR' THEN doc ->> '$.errorMessage' END AS error_message,
        CASE WHEN json_type(doc, '$.sensor_visits.door_name') = 'VARCHAR'
            THEN doc ->> '$.sensor_visits.door_name' END AS door_name,
        CASE WHEN json_type(doc, '$.sensor_visits.open_date') = 'VARCHAR'
            THEN doc ->> '$.sensor_visits.open_date' END AS date_text,
        CASE WHEN json_type(doc, '$.sensor_visits.datas') = 'ARRAY' THEN [
            {
                'hour': CASE
                    WHEN json_type(e, '$.hour') LIKE '%BIGINT'
                        AND coalesce(json_type(e, '$.visits_nb'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
                    THEN try_cast(json_extract_string(e, '$.hour') AS INT) END,
                'visits_nb': try_cast(json_extract_string(e, '$.visits_nb') AS DOUBLE)
            } FOR e IN json_extract(doc, '$.sensor_visits.datas[*]')
        ] END AS datas
    FROM documents
)
SELECT payload_id, fetched_at, value, response_code, error_message, door_name, open_date, datas, CASE
    WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
    WHEN response_code != 200 THEN 'error_response'
    WHEN response_code IS NULL OR door_name IS NULL OR fields.date_text IS NULL OR datas IS NULL
        OR len([e FOR e IN datas IF e.hour IS NULL]) > 0 THEN 'bad_shape'
    WHEN open_date IS NULL THEN 'bad_date'
END AS reason
FROM fields LEFT JOIN {{ iso_dates }} USING (date_text)
