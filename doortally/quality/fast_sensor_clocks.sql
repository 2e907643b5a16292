SELECT door_name, count(*) AS observed_days, count(*) FILTER (seconds > 1) AS days_ahead,
    max(day) FILTER (seconds > 1) AS last_ahead, median(seconds) FILTER (seconds > 1) AS lead_seconds
FROM (
    SELECT door_name, received_at::DATE AS day, max(epoch_us(ts) - epoch_us(received_at)) / 1e6 AS seconds
    FROM {{ placed_passages }} SEMI JOIN doors USING (door_name)
    GROUP BY ALL
)
GROUP BY door_name
HAVING days_ahead > 0
