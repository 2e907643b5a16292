WITH deciding AS (
    SELECT * FROM door_changes
    WHERE change_kind = 'drop'
        OR (change_kind = 'put' AND avg_door_passes IS NOT NULL AND std_door_passes IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY door_name ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT door_name, store_id, avg_door_passes, std_door_passes,
    coalesce(pct_dysfunction, 0.05) AS pct_dysfunction, coalesce(pct_breakdown, 0.015) AS pct_breakdown, changed_at
FROM (
    SELECT * FROM doors ANTI JOIN deciding USING (door_name)
    UNION ALL BY NAME
    SELECT * FROM deciding WHERE change_kind = 'put'
)
