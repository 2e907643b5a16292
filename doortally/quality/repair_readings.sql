WITH known AS (
    SELECT * FROM {{ current_readings }} SEMI JOIN doors USING (door_name)
), slots AS (
    SELECT *, isodow(open_date) AS weekday, unnest(range(8, 20))::INT AS hour
    FROM (
        SELECT door_name, unnest(generate_series(min(open_date), max(open_date), INTERVAL 1 DAY))::DATE AS open_date
        FROM known
        GROUP BY door_name
    )
    WHERE isodow(open_date) < 7
), means AS (
    SELECT door_name, isodow(open_date) AS weekday, hour, sum(visits_nb) / count(*) AS mean
    FROM known
    WHERE healthy
    GROUP BY ALL
), judged AS (
    SELECT *, CASE
        WHEN healthy THEN 'kept' WHEN visits_nb > 0 THEN 'rescaled' WHEN mean IS NULL THEN 'unfilled' ELSE 'imputed'
    END AS repair
    FROM slots LEFT JOIN known USING (door_name, open_date, hour) LEFT JOIN means USING (door_name, weekday, hour)
)
SELECT door_name, open_date, hour, visits_nb AS original_nb,
    round_even(CASE repair WHEN 'kept' THEN visits_nb WHEN 'rescaled' THEN visits_nb * 10 ELSE mean END, 0)::BIGINT
        AS visits_nb,
    repair
FROM judged
