-- The door-days with twelve values, at least five of them different.
SELECT door_name, open_date, list(visits_nb ORDER BY hour) AS counts, sum(visits_nb) AS visits
FROM {{ current_readings }}
GROUP BY door_name, open_date
HAVING count(visits_nb) = 12 AND count(DISTINCT visits_nb) >= 5
