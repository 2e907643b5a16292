WITH days AS (
    SELECT door_name, open_date, sum(visits_nb) AS visits
    FROM {{ current_readings }}
    WHERE healthy
    GROUP BY door_name, open_date
    HAVING count(*) = 12
), splits AS (
    SELECT door_name, open_date AS shift_date,
        avg(visits) OVER earlier AS mean_before, avg(visits) OVER later AS mean_after,
        var_pop(visits) OVER earlier * count(*) OVER earlier + var_pop(visits) OVER later * count(*) OVER later AS loss
    FROM days
    WINDOW earlier AS (PARTITION BY door_name ORDER BY open_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
        later AS (PARTITION BY door_name ORDER BY open_date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
    QUALIFY count(*) OVER earlier >= 6 AND count(*) OVER later >= 6
)
SELECT door_name, shift_date, mean_before, mean_after,
    greatest(mean_before, mean_after) - 1.5 * least(mean_before, mean_after) > 1e-9 AS is_shift
FROM splits
QUALIFY row_number() OVER (PARTITION BY door_name ORDER BY round(loss, 5), shift_date) = 1
