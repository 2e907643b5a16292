SELECT * EXCLUDE (d, b), b AS null_chance, greatest(0, d - b) AS scaled_chance
FROM (
    SELECT *,
        if(isnan(pct_dysfunction), 0, least(1, greatest(0, pct_dysfunction))) AS d,
        if(isnan(pct_breakdown), 0, least(1, greatest(0, pct_breakdown))) AS b
    FROM (
        SELECT door_name, store_id, avg_door_passes, std_door_passes,
            coalesce(pct_dysfunction, 0.05) AS pct_dysfunction, coalesce(pct_breakdown, 0.015) AS pct_breakdown
        FROM doors
    )
)
