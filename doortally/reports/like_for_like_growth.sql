WITH sound AS (
    SELECT * FROM {{ store_readings }} WHERE healthy
)
SELECT later.store_id, date_trunc('week', later.open_date)::DATE AS week_start, count(*) AS paired_slots,
    sum(later.visits_nb)::BIGINT AS visits, sum(earlier.visits_nb)::BIGINT AS previous_visits,
    visits / nullif(previous_visits, 0) AS growth_ratio
FROM sound later JOIN sound earlier
    ON earlier.door_name = later.door_name AND earlier.hour = later.hour AND earlier.open_date = later.open_date - 7
GROUP BY later.store_id, week_start
