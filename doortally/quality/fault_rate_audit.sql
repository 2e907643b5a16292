WITH days AS (
    SELECT door_name, bool_or(visits_nb IS NULL) AS broken, bool_or(visits_nb != floor(visits_nb)) AS scaled
    FROM {{ current_readings }}
    GROUP BY door_name, open_date
)
SELECT door_name, count(broken) AS observed_days, count(*) FILTER (broken) AS null_days,
    count(*) FILTER (scaled AND NOT broken) AS scaled_days,
    observed_days * null_chance AS expected_null_days, observed_days * scaled_chance AS expected_scaled_days,
    null_days - expected_null_days > 3 * sqrt(expected_null_days * (1 - null_chance)) AS worn
FROM {{ door_catalog }} LEFT JOIN days USING (door_name)
GROUP BY door_name, null_chance, scaled_chance
