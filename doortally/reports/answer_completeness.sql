SELECT request_date, count(*) FILTER (hours = 12) AS complete_nb,
    count(*) FILTER (hours BETWEEN 1 AND 11) AS partial_nb, count(*) FILTER (hours = 0) AS empty_nb
FROM (
    SELECT requested_at::DATE AS request_date,
        count(DISTINCT hour) FILTER (hour BETWEEN 8 AND 19 AND loaded_at <= requested_at) AS hours
    FROM {{ validated_requests }} LEFT JOIN readings USING (door_name, open_date)
    WHERE status = 'ok'
    GROUP BY request_id, request_date
)
GROUP BY request_date
