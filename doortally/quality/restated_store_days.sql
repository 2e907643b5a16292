WITH morning AS (
    SELECT door_name, open_date, hour, reading_id, CASE WHEN isfinite(visits_nb) THEN visits_nb END AS morning_nb
    FROM readings
    WHERE loaded_at < open_date + INTERVAL 30 HOUR
    QUALIFY row_number() OVER (PARTITION BY door_name, open_date, hour ORDER BY reading_id DESC) = 1
)
SELECT store_id, open_date, coalesce(sum(morning_nb), 0) AS morning_visits,
    coalesce(sum(visits_nb), 0) AS final_visits, count(*) FILTER (reading_id IS NULL) AS late_slots,
    count(*) FILTER (reading_id IS NOT NULL AND morning_nb IS DISTINCT FROM visits_nb) AS revised_slots
FROM {{ store_readings }} LEFT JOIN morning USING (door_name, open_date, hour)
GROUP BY store_id, open_date
HAVING late_slots + revised_slots > 0
