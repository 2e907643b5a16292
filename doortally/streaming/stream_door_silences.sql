WITH instants AS (
    SELECT DISTINCT door_name, open_date,
        unnest([ts, open_date + INTERVAL 8 HOUR, open_date + INTERVAL 20 HOUR]) AS silent_from
    FROM {{ placed_passages }} SEMI JOIN doors USING (door_name)
    WHERE hour BETWEEN 8 AND 19 AND isodow(open_date) < 7
)
SELECT door_name, silent_from,
    lead(silent_from) OVER (PARTITION BY door_name, open_date ORDER BY silent_from) AS silent_to,
    (epoch_us(silent_to) - epoch_us(silent_from)) // 1000000 AS silent_seconds
FROM instants
QUALIFY silent_seconds >= 7200
