WITH puts AS (
    SELECT * FROM door_changes
    WHERE change_kind = 'put' AND avg_door_passes IS NOT NULL AND std_door_passes IS NOT NULL
), profiled AS (
    SELECT r.*, coalesce(p.avg_door_passes, d.avg_door_passes) AS mean,
        coalesce(p.std_door_passes, d.std_door_passes) AS spread
    FROM {{ current_readings }} r
    JOIN doors d ON d.door_name = r.door_name
    LEFT JOIN puts p ON p.door_name = r.door_name AND changed_at < open_date
    QUALIFY row_number() OVER (PARTITION BY r.door_name, open_date, hour ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT door_name, open_date, hour, visits_nb, mean * weight AS expected_nb,
    (visits_nb - expected_nb) / (spread * weight) AS z_score
FROM profiled JOIN {{ hour_weights }} USING (hour)
WHERE spread > 0 AND abs(z_score) > 4
