-- Each passage with a door and a time, once.
SELECT DISTINCT *, ts::DATE AS open_date, hour(ts)::INT AS hour
FROM passages
WHERE door_name IS NOT NULL AND ts IS NOT NULL
