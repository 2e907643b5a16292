SELECT date_trunc('hour', requested_at) AS hour_start, count(*) AS requests_nb,
    count(*) FILTER (status = 'ok') AS ok_nb, count(*) FILTER (status = 'closed') AS closed_nb,
    count(*) FILTER (status = 'bad_date') AS bad_date_nb,
    count(*) FILTER (status = 'unknown_door') AS unknown_door_nb,
    count(*) FILTER (status = 'missing_param') AS missing_param_nb,
    requests_nb >= 10 AND 5 * (bad_date_nb + unknown_door_nb) > requests_nb AS alarm
FROM {{ validated_requests }}
GROUP BY hour_start
