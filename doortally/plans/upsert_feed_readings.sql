WITH stored AS (
    SELECT * FROM readings
    QUALIFY row_number() OVER (PARTITION BY door_name, open_date, hour ORDER BY reading_id DESC) = 1
), fetched AS (
    SELECT door_name, open_date, hour, visits_nb, fetched_at
    FROM {{ read_feed }} JOIN payloads USING (payload_id) SEMI JOIN doors USING (door_name)
    WHERE hour BETWEEN 8 AND 19 AND isodow(open_date) < 7
    QUALIFY row_number() OVER (
        PARTITION BY door_name, open_date, hour ORDER BY fetched_at DESC, payload_id DESC, entry_no DESC
    ) = 1
), compared AS (
    SELECT door_name, open_date, hour, loaded_at, fetched_at, fetched.visits_nb AS fetched_nb,
        CASE WHEN isfinite(stored.visits_nb) THEN stored.visits_nb END AS stored_nb,
        loaded_at IS NULL OR coalesce(fetched_at > loaded_at, false) AS replaced
    FROM stored FULL JOIN fetched USING (door_name, open_date, hour)
)
SELECT door_name, open_date, hour, if(replaced, fetched_nb, stored_nb) AS visits_nb,
    if(replaced, 'feed', 'stored') AS origin, if(replaced, fetched_at, loaded_at) AS updated_at
FROM compared
