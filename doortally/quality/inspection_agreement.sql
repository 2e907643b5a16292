WITH latest AS (
    SELECT * FROM inspections
    QUALIFY row_number() OVER (PARTITION BY door_name, open_date, hour ORDER BY inspection_id DESC) = 1
), outcomes AS (
    SELECT verdict, replace(coalesce(finding, 'none'), 'low', 'dysfunction') AS finding
    FROM latest
    SEMI JOIN {{ current_readings }} USING (door_name, open_date, hour)
    LEFT JOIN {{ detect_reading_faults }} USING (door_name, open_date, hour)
    WHERE verdict IN ('ok', 'dysfunction', 'breakdown')
)
SELECT fault,
    count(*) FILTER (verdict = finding) AS true_positives,
    count(*) FILTER (verdict != fault) AS false_positives,
    count(*) FILTER (finding != fault) AS false_negatives,
    true_positives / nullif(true_positives + false_positives, 0) AS "precision",
    true_positives / nullif(true_positives + false_negatives, 0) AS recall
FROM outcomes JOIN (VALUES ('dysfunction'), ('breakdown')) faults(fault) ON fault IN (verdict, finding)
GROUP BY fault
