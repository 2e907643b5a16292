WITH marked AS (
    SELECT *, if(requested_at <= lag(requested_at) OVER w + INTERVAL 300 SECOND, 0, 1) AS starts
    FROM {{ validated_requests }}
    WHERE caller_id IS NOT NULL
    WINDOW w AS (PARTITION BY caller_id, door_name, date_text ORDER BY requested_at, request_id)
), numbered AS (
    SELECT *, sum(starts) OVER w AS chain_no
    FROM marked
    WINDOW w AS (PARTITION BY caller_id, door_name, date_text ORDER BY requested_at, request_id)
)
SELECT min(request_id) FILTER (starts = 1) AS first_request_id, caller_id, door_name, date_text, status,
    count(*) AS attempts, min(requested_at) AS started_at, max(requested_at) AS ended_at
FROM numbered
GROUP BY caller_id, door_name, date_text, status, chain_no
HAVING count(*) > 1
