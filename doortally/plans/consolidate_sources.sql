WITH reported AS (
    SELECT door_name, open_date, hour, visits_nb AS reading_nb, healthy FROM {{ current_readings }}
), measured AS (
    SELECT door_name, open_date, hour, visits_nb AS measured_nb FROM {{ measured_readings }}
), logged AS (
    SELECT door_name, open_date, hour, count(*) AS passages_nb
    FROM {{ placed_passages }}
    WHERE hour BETWEEN 8 AND 19 AND isodow(open_date) < 7
    GROUP BY ALL
)
SELECT door_name, open_date, hour, reading_nb, measured_nb, passages_nb,
    CASE WHEN healthy THEN reading_nb WHEN measured_nb >= 0 THEN measured_nb ELSE passages_nb END AS visits_nb,
    CASE
        WHEN healthy THEN 'reading' WHEN measured_nb >= 0 THEN 'measurement' WHEN passages_nb > 0 THEN 'passages'
        ELSE 'none'
    END AS source
FROM reported FULL JOIN measured USING (door_name, open_date, hour) FULL JOIN logged USING (door_name, open_date, hour)
WHERE door_name IN (SELECT door_name FROM doors)
