WITH RECURSIVE days AS (
    SELECT * FROM {{ full_days }} SEMI JOIN doors USING (door_name)
), links AS (
    SELECT a.door_name, b.door_name AS other
    FROM days a JOIN days b USING (open_date, counts)
    WHERE a.door_name != b.door_name
    GROUP BY a.door_name, b.door_name
    HAVING count(*) >= 3
), reached AS (
    SELECT door_name, other FROM links
    UNION
    SELECT reached.door_name, links.other FROM reached JOIN links ON reached.other = links.door_name
)
SELECT door_name, min(other) AS group_name, count(*) AS group_size,
    (SELECT count(*) FROM links WHERE links.door_name = reached.door_name) AS linked_doors
FROM reached
GROUP BY door_name
