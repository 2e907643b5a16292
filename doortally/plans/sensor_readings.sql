WITH door_days AS (
    SELECT door_name, unnest(generate_series(
        (SELECT min(received_at)::DATE FROM passages), (SELECT max(received_at)::DATE FROM passages), INTERVAL 1 DAY
    ))::DATE AS open_date
    FROM doors
), slots AS (
    SELECT *, unnest(range(8, 20))::INT AS hour FROM door_days WHERE isodow(open_date) < 7
)
SELECT door_name, open_date, hour, coalesce(c.visits_nb, 0) AS passages_nb,
    trunc(coalesce(c.visits_nb, 0) * weight)::BIGINT AS visits_nb
FROM slots JOIN {{ hour_weights }} USING (hour) LEFT JOIN {{ hourly_counts }} c USING (door_name, open_date, hour)
