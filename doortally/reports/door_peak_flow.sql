SELECT door_name, open_date, count(*) AS day_passages,
    first(ts ORDER BY in_window DESC, ts) AS peak_start, max(in_window) AS peak_passages
FROM (
    SELECT *, count(*) OVER (
        PARTITION BY door_name, open_date ORDER BY epoch_us(ts) RANGE BETWEEN CURRENT ROW AND 899999999 FOLLOWING
    ) AS in_window
    FROM {{ placed_passages }} SEMI JOIN doors USING (door_name)
)
GROUP BY door_name, open_date
