WITH weeks AS (
    SELECT door_name, date_trunc('week', open_date)::DATE AS week_start, store_id, sum(visits_nb)::BIGINT AS visits
    FROM {{ store_readings }}
    WHERE healthy
    GROUP BY ALL
), shares AS (
    SELECT *, visits / nullif(sum(visits) OVER (PARTITION BY store_id, week_start), 0) AS visit_share,
        rank() OVER (PARTITION BY store_id, week_start ORDER BY visits DESC)::INT AS door_rank
    FROM weeks
)
SELECT later.*, earlier.visit_share AS previous_share
FROM shares later
LEFT JOIN shares earlier ON earlier.door_name = later.door_name AND earlier.week_start = later.week_start - 7
