-- The opening hours with their day part and weight.
SELECT unnest(range(start_hour, end_hour))::INT AS hour, start_hour, weight::DOUBLE AS weight
FROM (VALUES (8, 12, 0.5), (12, 14, 1.5), (14, 18, 0.75), (18, 20, 2)) parts(start_hour, end_hour, weight)
