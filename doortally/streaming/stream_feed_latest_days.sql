SELECT door_name, open_date, payload_id, fetched_at,
    count(*) OVER (PARTITION BY door_name, open_date) AS versions, datas
FROM {{ usable_documents }}
QUALIFY row_number() OVER (PARTITION BY door_name, open_date ORDER BY fetched_at DESC, payload_id DESC) = 1
