SELECT payload_id, violation, door_name, open_date
FROM (
    SELECT *, unnest([
        CASE WHEN door_name NOT IN (SELECT door_name FROM doors) THEN 'unknown_door' END,
        CASE WHEN isodow(open_date) = 7 THEN 'closed_day' END,
        CASE WHEN [e.hour FOR e IN datas] != range(8, 20) THEN 'wrong_hours' END,
        CASE WHEN len([e FOR e IN datas IF e.visits_nb IS NULL OR e.visits_nb != floor(e.visits_nb)]) > 1
            THEN 'several_faults' END
    ]) AS violation
    FROM {{ usable_documents }}
)
WHERE violation IS NOT NULL
