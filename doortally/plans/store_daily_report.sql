WITH latest AS (
    SELECT payload_id, door_name, open_date FROM {{ usable_documents }}
    WHERE isodow(open_date) < 7
    QUALIFY row_number() OVER (PARTITION BY door_name, open_date ORDER BY fetched_at DESC, payload_id DESC) = 1
), entries AS (
    SELECT payload_id, visits_nb FROM {{ read_feed }}
    WHERE hour BETWEEN 8 AND 19
    QUALIFY row_number() OVER (PARTITION BY payload_id, hour ORDER BY entry_no DESC) = 1
), store_doors AS (
    SELECT door_name, store_id, store_name, count(*) OVER (PARTITION BY store_id) AS doors_expected
    FROM doors JOIN stores USING (store_id)
)
SELECT store_id, open_date, store_name, doors_expected, count(DISTINCT door_name) AS doors_reporting,
    count(visits_nb) AS measured_slots, coalesce(sum(visits_nb), 0) AS visits,
    count(visits_nb) / (12 * doors_expected) AS coverage
FROM latest JOIN store_doors USING (door_name) LEFT JOIN entries USING (payload_id)
GROUP BY store_id, open_date, store_name, doors_expected
