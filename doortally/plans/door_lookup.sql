SELECT DISTINCT passage_id, p.door_name, ts, d.door_name IS NOT NULL AS door_known,
    store_id, avg_door_passes, std_door_passes, pct_dysfunction, pct_breakdown
FROM passages p LEFT JOIN {{ door_catalog }} d ON p.door_name = d.door_name
