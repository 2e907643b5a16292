WITH pauses AS (
    SELECT *, epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY door_name ORDER BY ts, passage_id) AS pause
    FROM {{ placed_passages }} SEMI JOIN doors USING (door_name)
), numbered AS (
    SELECT *, sum(if(pause <= 3000000, 0, 1)) OVER (PARTITION BY door_name ORDER BY ts, passage_id) AS group_no
    FROM pauses
), parties AS (
    SELECT door_name, min(open_date) AS open_date,
        count(*) FILTER (pause < 200000) AS doubles, count(*) - doubles AS people
    FROM numbered
    GROUP BY door_name, group_no
)
SELECT door_name, open_date, count(*) AS groups_nb, sum(people)::BIGINT AS people_nb,
    sum(doubles)::BIGINT AS double_triggers, max(people) AS largest_group
FROM parties
GROUP BY door_name, open_date
