SELECT store_id, open_date, hour, count(*) AS doors_reporting, count(*) FILTER (visits_nb IS NULL) AS null_doors,
    count(*) FILTER (visits_nb != floor(visits_nb)) AS scaled_doors,
    list(door_name ORDER BY door_name) FILTER (visits_nb IS NULL OR visits_nb != floor(visits_nb)) AS door_names,
    null_doors + scaled_doors = doors_reporting AS whole_store
FROM {{ store_readings }}
GROUP BY store_id, open_date, hour
HAVING null_doors + scaled_doors >= 2
