SELECT door_name, open_date, hour, rounded_nb, visits_nb
FROM {{ daypart_weight }} SEMI JOIN doors USING (door_name)
WHERE hour BETWEEN 8 AND 19 AND isodow(open_date) < 7
QUALIFY row_number() OVER (PARTITION BY door_name, open_date, hour ORDER BY measurement_id DESC) = 1
