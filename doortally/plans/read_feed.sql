SELECT payload_id, generate_subscripts(datas, 1)::INT AS entry_no, door_name, open_date,
    unnest(datas).hour AS hour, unnest(datas).visits_nb AS visits_nb
FROM {{ usable_documents }}
