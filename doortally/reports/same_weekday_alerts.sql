WITH days AS (
    SELECT door_name, open_date, sum(visits_nb) AS visits
    FROM {{ current_readings }} SEMI JOIN doors USING (door_name)
    GROUP BY door_name, open_date
    HAVING count(visits_nb) = 12
), compared AS (
    SELECT d.door_name, d.open_date, d.visits, count(b.visits) AS baseline_days, avg(b.visits) AS baseline,
        CASE WHEN baseline > 0.000001 THEN d.visits / baseline END AS ratio
    FROM days d LEFT JOIN days b ON b.door_name = d.door_name AND d.open_date - b.open_date IN (7, 14, 21, 28)
    GROUP BY d.door_name, d.open_date, d.visits
)
SELECT *, CASE
    WHEN baseline_days >= 3 AND round(ratio, 6) < 0.5 THEN 'low'
    WHEN baseline_days >= 3 AND round(ratio, 6) > 1.5 THEN 'high'
    ELSE 'none'
END AS alert
FROM compared
