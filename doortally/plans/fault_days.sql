SELECT door_name, open_date, u, fault_hour,
    u < pct_dysfunction AND NOT isnan(pct_dysfunction) AS is_dysfunction,
    u < pct_breakdown AND NOT isnan(pct_breakdown) AS is_breakdown
FROM {{ expected_door_days }} JOIN {{ door_catalog }} USING (door_name) JOIN {{ daily_draws }} USING (open_date)
WHERE is_dysfunction OR is_breakdown
