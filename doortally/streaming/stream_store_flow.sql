SELECT store_id, window_start, count(*) AS passages_nb, count(DISTINCT door_name) AS doors_active
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, ts) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM {{ placed_passages }} JOIN doors USING (door_name)
    WHERE store_id IS NOT NULL AND received_at BETWEEN ts - INTERVAL 20 MINUTE AND ts + INTERVAL 20 MINUTE
)
GROUP BY store_id, window_start
