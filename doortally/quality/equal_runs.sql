-- The maximal runs of consecutive trading hours in which a door has one value.
WITH numbered AS (
    SELECT *, open_date - DATE '0001-01-01' AS day, (day - day // 7) * 12 + hour AS slot FROM {{ current_readings }}
), marked AS (
    SELECT *, lag(slot) OVER w IS DISTINCT FROM slot - 1 OR lag(visits_nb) OVER w IS DISTINCT FROM visits_nb AS starts
    FROM numbered
    WINDOW w AS (PARTITION BY door_name ORDER BY slot)
)
SELECT door_name, min(open_date) AS start_date, arg_min(hour, slot) AS start_hour,
    max(open_date) AS end_date, arg_max(hour, slot) AS end_hour, count(*) AS slots,
    min(visits_nb) AS visits_nb, min(slot) AS first_slot, max(slot) AS last_slot
FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY door_name ORDER BY slot) AS run FROM marked)
GROUP BY door_name, run
