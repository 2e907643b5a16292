-- The success documents that can be ingested.
SELECT payload_id, fetched_at, door_name, open_date, datas FROM {{ parsed_payloads }} WHERE reason IS NULL
