SELECT store_id, (isodow(open_date) - 1)::INT AS weekday, hour, count(*) AS observed_days,
    avg(visits) AS mean_visits, median(visits) AS median_visits, max(visits)::BIGINT AS max_visits
FROM (
    SELECT store_id, open_date, hour, sum(visits_nb) AS visits
    FROM {{ store_readings }}
    GROUP BY store_id, open_date, hour
    HAVING bool_and(healthy)
)
GROUP BY ALL
