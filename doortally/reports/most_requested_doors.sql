SELECT door_name, count(*) AS requests_nb, door_name IN (SELECT door_name FROM doors) AS door_known
FROM requests
WHERE door_name IS NOT NULL
GROUP BY door_name
HAVING 200 * count(*) >= (SELECT count(door_name) FROM requests)
