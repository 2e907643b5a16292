-- Every request with its date, status, code and message.
WITH judged AS (
    SELECT r.*, open_date, CASE
        WHEN door_name IS NULL OR r.date_text IS NULL THEN 'missing_param'
        WHEN door_name NOT IN (SELECT door_name FROM doors) THEN 'unknown_door'
        WHEN open_date IS NULL THEN 'bad_date'
        WHEN isodow(open_date) = 7 THEN 'closed'
        ELSE 'ok'
    END AS status
    FROM requests r LEFT JOIN {{ iso_dates }} USING (date_text)
)
SELECT *, CASE status WHEN 'ok' THEN 200 WHEN 'missing_param' THEN 422 ELSE 400 END AS response_code,
    CASE status
        WHEN 'missing_param' THEN 'Missing request parameter'
        WHEN 'unknown_door' THEN 'The door ' || door_name || ' does not exist in the database'
        WHEN 'bad_date' THEN 'Error on input date ' || date_text || ', date format is yyyy-mm-dd'
        WHEN 'closed' THEN 'Error, weekday selected is a Sunday, no data provided'
        ELSE 'Successfully fetched visits for the day ' || date_text || ' and the ' || door_name || ' door'
    END AS message
FROM judged
