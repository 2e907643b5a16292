WITH fetches AS (
    SELECT payload_id, door_name, open_date,
        lag(payload_id) OVER (PARTITION BY door_name, open_date ORDER BY fetched_at, payload_id) AS previous_payload_id
    FROM {{ usable_documents }}
), entries AS (
    SELECT payload_id, hour, visits_nb FROM {{ read_feed }}
    QUALIFY row_number() OVER (PARTITION BY payload_id, hour ORDER BY entry_no DESC) = 1
), later AS MATERIALIZED (
    SELECT * FROM fetches JOIN entries USING (payload_id)
)
SELECT later.payload_id, later.hour, previous_payload_id, door_name, open_date,
    earlier.visits_nb AS old_nb, later.visits_nb AS new_nb
FROM later JOIN entries earlier ON earlier.payload_id = previous_payload_id AND earlier.hour = later.hour
WHERE earlier.visits_nb IS DISTINCT FROM later.visits_nb
