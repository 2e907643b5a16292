SELECT door_name, open_date, hour, count(*) AS passages_nb, trunc(count(*) * weight)::BIGINT AS visits_nb,
    max(received_at) AS last_received_at
FROM {{ placed_passages }} SEMI JOIN doors USING (door_name) JOIN {{ hour_weights }} USING (hour)
WHERE isodow(open_date) < 7
GROUP BY door_name, open_date, hour, weight
