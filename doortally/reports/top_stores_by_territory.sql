SELECT territory, month_start,
    row_number() OVER (PARTITION BY territory, month_start ORDER BY density DESC, store_id)::INT AS place,
    store_id, visits, observed_days, density
FROM (
    SELECT territory, date_trunc('month', open_date)::DATE AS month_start, store_id,
        sum(visits_nb)::BIGINT AS visits, count(DISTINCT open_date) AS observed_days,
        visits / (observed_days * floor_m2) AS density
    FROM {{ store_readings }} JOIN stores USING (store_id)
    WHERE healthy AND territory IS NOT NULL AND floor_m2 > 0
    GROUP BY territory, month_start, store_id, floor_m2
)
QUALIFY place <= 5
