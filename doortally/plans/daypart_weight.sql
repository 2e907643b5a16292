SELECT c.*, trunc(rounded_nb * coalesce(weight, 1))::BIGINT AS visits_nb
FROM {{ round_counts }} c LEFT JOIN {{ hour_weights }} USING (hour)
