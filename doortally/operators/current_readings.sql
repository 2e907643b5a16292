-- Each trading hour's latest reading, with NaN and infinities as null.
SELECT door_name, open_date, hour, v AS visits_nb, coalesce(v >= 0 AND v = floor(v), false) AS healthy
FROM (
    SELECT *, CASE WHEN isfinite(visits_nb) THEN visits_nb END AS v
    FROM readings
    WHERE hour BETWEEN 8 AND 19 AND isodow(open_date) < 7
    QUALIFY row_number() OVER (PARTITION BY door_name, open_date, hour ORDER BY reading_id DESC) = 1
)
