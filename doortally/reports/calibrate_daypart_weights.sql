WITH whole_days AS (
    SELECT * FROM {{ current_readings }} SEMI JOIN doors USING (door_name)
    WHERE healthy
    QUALIFY count(*) OVER (PARTITION BY door_name, open_date) = 12
)
SELECT door_name, start_hour, count(DISTINCT open_date) AS observed_days, avg(visits_nb) AS mean_visits,
    weight AS default_weight, avg(visits_nb) / nullif(min(door_mean), 0) AS fitted_weight
FROM (SELECT *, avg(visits_nb) OVER (PARTITION BY door_name) AS door_mean FROM whole_days)
JOIN {{ hour_weights }} USING (hour)
GROUP BY door_name, start_hour, weight
