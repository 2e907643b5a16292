WITH faulted AS (
    SELECT *, fault = 'ok' OR (fault = 'dysfunction' AND original_nb % 10 = 0) AS whole
    FROM {{ inject_faults }} SEMI JOIN doors USING (door_name)
    WHERE original_nb >= 0 AND original_nb = floor(original_nb)
), judged AS (
    SELECT fault AS injected, CASE
        WHEN visits_nb IS NULL THEN 'breakdown'
        WHEN NOT whole THEN 'dysfunction'
        WHEN typical_nb >= 10 AND typical_nb > 5 * visits_nb THEN 'low'
        ELSE 'none'
    END AS finding
    FROM (SELECT *, median(if(whole, visits_nb, NULL)) OVER (PARTITION BY door_name, hour) AS typical_nb FROM faulted)
)
SELECT injected, finding, count(*) AS slots, count(*) / sum(count(*)) OVER (PARTITION BY injected) AS slot_share
FROM judged
GROUP BY injected, finding
