-- The current readings of doors that have a store.
SELECT r.*, store_id
FROM {{ current_readings }} r JOIN doors USING (door_name)
WHERE store_id IS NOT NULL
