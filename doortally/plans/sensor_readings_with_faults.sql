SELECT door_name, open_date, hour,
    CASE fault WHEN 'ok' THEN visits_nb::DOUBLE WHEN 'dysfunction' THEN visits_nb * 0.1::DOUBLE END AS visits_nb, fault
FROM (
    SELECT *, CASE
        WHEN hour = fault_hour AND u < pct_breakdown AND NOT isnan(pct_breakdown) THEN 'breakdown'
        WHEN hour = fault_hour AND u < pct_dysfunction AND NOT isnan(pct_dysfunction) THEN 'dysfunction'
        ELSE 'ok'
    END AS fault
    FROM {{ sensor_readings }} JOIN {{ door_catalog }} USING (door_name) JOIN {{ daily_draws }} USING (open_date)
)
