SELECT request_id, date_text, open_date, (isodow(open_date) - 1)::INT AS weekday,
    (open_date - DATE '0001-01-01' + 1)::INT AS ordinal
FROM requests LEFT JOIN {{ iso_dates }} USING (date_text)
