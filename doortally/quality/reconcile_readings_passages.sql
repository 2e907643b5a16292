SELECT *, reported / nullif(counted, 0) AS ratio, round(10 * abs(reported - counted), 6) > counted AS mismatch
FROM (
    SELECT door_name, open_date, count(*) AS compared_slots, sum(r.visits_nb) AS reported,
        coalesce(sum(c.visits_nb), 0)::BIGINT AS counted
    FROM {{ current_readings }} r
    SEMI JOIN doors USING (door_name)
    LEFT JOIN {{ hourly_counts }} c USING (door_name, open_date, hour)
    WHERE r.visits_nb IS NOT NULL
        AND open_date >= (SELECT min(received_at)::DATE FROM passages)
        AND open_date <= (SELECT max(received_at)::DATE FROM passages)
    GROUP BY door_name, open_date
)
