-- Every door on every open date that the readings span.
SELECT *
FROM (
    SELECT door_name, unnest(generate_series(
        (SELECT min(open_date) FROM readings), (SELECT max(open_date) FROM readings), INTERVAL 1 DAY
    ))::DATE AS open_date
    FROM doors
)
WHERE isodow(open_date) < 7
