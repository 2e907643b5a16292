WITH shut AS (
    SELECT *, CASE
        WHEN isodow(open_date) = 7 THEN 'sunday'
        WHEN hour < 8 THEN 'before_opening'
        WHEN hour >= 20 THEN 'after_closing'
    END AS closure
    FROM {{ placed_passages }} JOIN doors USING (door_name)
    WHERE store_id IS NOT NULL AND closure IS NOT NULL
)
SELECT store_id, open_date AS passage_date, closure, count(*) AS passages_nb,
    count(DISTINCT door_name) AS doors_used, min(ts) AS first_ts, max(ts) AS last_ts,
    first(door_name ORDER BY at_door DESC, door_name) AS busiest_door
FROM (SELECT *, count(*) OVER (PARTITION BY door_name, open_date, closure) AS at_door FROM shut)
GROUP BY store_id, open_date, closure
