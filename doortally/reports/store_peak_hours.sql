WITH hours AS (
    SELECT store_id, open_date, hour, sum(visits_nb)::BIGINT AS visits
    FROM {{ store_readings }}
    WHERE healthy
    GROUP BY ALL
), peaks AS (
    SELECT store_id, open_date, sum(visits)::BIGINT AS day_visits,
        first(hour ORDER BY visits DESC, hour) AS peak_hour, max(visits) AS peak_visits
    FROM hours
    GROUP BY store_id, open_date
), rushes AS (
    SELECT store_id, open_date, rush_start, sum(visits)::BIGINT AS rush_visits
    FROM (SELECT *, unnest([hour - 2, hour - 1, hour]) AS rush_start FROM hours)
    WHERE rush_start BETWEEN 8 AND 17
    GROUP BY store_id, open_date, rush_start
    QUALIFY row_number() OVER (PARTITION BY store_id, open_date ORDER BY rush_visits DESC, rush_start) = 1
)
SELECT * FROM peaks JOIN rushes USING (store_id, open_date) WHERE day_visits > 0
