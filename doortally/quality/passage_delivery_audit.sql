SELECT door_name, received_at::DATE AS delivery_date,
    coalesce(door_name IN (SELECT door_name FROM doors), false) AS door_known,
    count(DISTINCT passage_id) AS passages_nb, count(*) - count(DISTINCT passage_id) AS resent_nb,
    count(DISTINCT passage_id) FILTER (ts IS NULL) AS no_time_nb,
    count(DISTINCT passage_id) FILTER (ts > received_at) AS ahead_nb,
    count(DISTINCT passage_id) FILTER (
        received_at > ts + INTERVAL 1 HOUR AND received_at <= ts + INTERVAL 30 DAY
    ) AS late_nb,
    count(DISTINCT passage_id) FILTER (received_at > ts + INTERVAL 30 DAY) AS stale_nb
FROM passages
GROUP BY door_name, delivery_date
