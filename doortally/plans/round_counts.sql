SELECT measurement_id, door_name, open_date, hour,
    CASE WHEN abs(raw_visits) <= 1e15 THEN round_even(raw_visits, 0) END::BIGINT AS rounded_nb
FROM measurements
