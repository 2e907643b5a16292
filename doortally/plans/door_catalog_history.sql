WITH versions AS (
    SELECT *, 'put' AS change_kind FROM doors
    UNION ALL BY NAME
    SELECT * FROM door_changes
    WHERE change_kind = 'drop'
        OR (change_kind = 'put' AND avg_door_passes IS NOT NULL AND std_door_passes IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY door_name, changed_at ORDER BY change_id DESC) = 1
)
SELECT door_name, changed_at AS valid_from,
    lead(changed_at) OVER (PARTITION BY door_name ORDER BY changed_at NULLS FIRST) AS valid_to,
    store_id, avg_door_passes, std_door_passes,
    coalesce(pct_dysfunction, 0.05) AS pct_dysfunction, coalesce(pct_breakdown, 0.015) AS pct_breakdown
FROM versions
QUALIFY change_kind = 'put'
