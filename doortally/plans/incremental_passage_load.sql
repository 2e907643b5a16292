SELECT door_name, open_date, hour, count(*) AS passages_nb,
    count(*) FILTER (received_at::DATE > open_date) AS late_nb,
    min(received_at)::DATE AS first_delivery, max(received_at)::DATE AS last_delivery
FROM {{ placed_passages }} SEMI JOIN doors USING (door_name)
WHERE hour BETWEEN 8 AND 19 AND isodow(open_date) < 7
GROUP BY door_name, open_date, hour
