-- The valid date texts among requests and payloads, with the day that each names.
WITH texts AS (
    SELECT date_text FROM requests
    UNION
    SELECT CASE WHEN json_valid(value) THEN value ->> '$.sensor_visits.open_date' END FROM payloads
), parts AS (
    SELECT date_text, replace(date_text, '-', '') AS compact, try_cast(date_text[1:4] AS INT) AS y
    FROM texts
    WHERE regexp_full_match(date_text, '[0-9]{4}(-[0-9]{2}-[0-9]{2}|[0-9]{4}|-W[0-9]{2}(-[1-7])?|W[0-9]{2}[1-7]?)')
), dates AS (
    SELECT *, CASE
        WHEN compact[5] = 'W' THEN date_trunc('week', make_date(y, 1, 4))::DATE
            + (7 * (try_cast(compact[6:7] AS INT) - 1) + coalesce(try_cast(compact[8] AS INT), 1) - 1)
        ELSE try_strptime(compact, '%Y%m%d')::DATE
    END AS open_date
    FROM parts
)
SELECT date_text, open_date
FROM dates
WHERE y >= 1 AND year(open_date) <= 9999 AND (compact[5] != 'W' OR isoyear(open_date) = y)
