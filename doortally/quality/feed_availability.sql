SELECT fetched_at::DATE AS fetch_date, count(*) FILTER (reason IS NULL) AS usable_nb,
    count(*) FILTER (reason = 'error_response' AND response_code BETWEEN 400 AND 499) AS refused_nb,
    count(*) FILTER (reason = 'error_response' AND response_code NOT BETWEEN 400 AND 499) AS failed_nb,
    count(*) FILTER (reason IN ('malformed', 'bad_shape', 'bad_date')) AS damaged_nb,
    avg(fetched_at::DATE - open_date) FILTER (reason IS NULL) AS mean_age_days,
    usable_nb / nullif(count(*) - refused_nb, 0) AS availability
FROM {{ parsed_payloads }}
GROUP BY fetch_date
