WITH grains AS (
    SELECT *, unnest(['day', 'week', 'month']) AS grain FROM {{ store_readings }} JOIN stores USING (store_id)
), scopes AS (
    SELECT *, unnest(['store', 'territory', 'chain']) AS scope FROM grains
)
SELECT grain, date_trunc(grain, open_date)::DATE AS period_start, scope,
    if(scope = 'chain', NULL, territory) AS territory, if(scope = 'store', store_id, NULL) AS store_id,
    coalesce(sum(visits_nb), 0) AS visits, count(visits_nb) AS measured_slots,
    count(*) FILTER (visits_nb IS NULL) AS null_slots, count(DISTINCT door_name) AS doors_reporting
FROM scopes
GROUP BY 1, 2, 3, 4, 5
