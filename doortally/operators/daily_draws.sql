-- The draw and the fault hour of seed 14 for every date of the readings and the passages.
SELECT open_date, ('0x' || digest[1:8])::BIGINT / 4294967296::DOUBLE AS u,
    (8 + ('0x' || digest[9:16])::BIGINT % 12)::INT AS fault_hour
FROM (
    SELECT open_date, md5('14|' || open_date::VARCHAR) AS digest
    FROM (
        SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS open_date
        FROM (SELECT open_date AS day FROM readings UNION SELECT received_at::DATE FROM passages)
    )
)
