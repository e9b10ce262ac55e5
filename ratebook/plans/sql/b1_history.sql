-- uses: b1_values
SELECT *, lag(amount) OVER by_date AS previous_amount,
    100 * (amount - previous_amount)::DOUBLE / nullif(previous_amount, 0) AS change_pct,
    100 * amount::DOUBLE / nullif(first_value(amount) OVER by_date, 0) AS tariff_index
FROM b1_values
WINDOW by_date AS (PARTITION BY agent_id ORDER BY process_date)
