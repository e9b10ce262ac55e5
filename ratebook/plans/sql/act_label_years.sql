SELECT *, right(act_ref, 4) AS year_text,
    year_text = year(effective_date)::VARCHAR AS is_effective_year
FROM acts
