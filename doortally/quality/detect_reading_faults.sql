SELECT door_name, open_date, hour, visits_nb, typical_nb, CASE
    WHEN visits_nb IS NULL THEN 'breakdown'
    WHEN visits_nb != floor(visits_nb) THEN 'dysfunction'
    WHEN visits_nb < 0 THEN 'negative'
    WHEN typical_nb >= 10 AND typical_nb > 5 * visits_nb THEN 'low'
END AS finding
FROM (
    SELECT *, median(if(healthy, visits_nb, NULL)) OVER (PARTITION BY door_name, hour) AS typical_nb
    FROM {{ current_readings }}
)
WHERE finding IS NOT NULL
