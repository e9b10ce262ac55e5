-- uses: named_slots, b1_values, prior_b1_tariffs
WITH sides AS (
    SELECT request_id, slot, agent AS agent_id,
        (
            SELECT arg_max(amount, process_date) FROM b1_values v
            WHERE v.agent_id = agent
                AND year(process_date) = req_year AND month(process_date) = req_month
        ) AS new_tariff,
        (
            SELECT max(tusd + te) FROM prior_b1_tariffs p
            WHERE p.request_id = s.request_id AND p.slot = s.slot
        )::DECIMAL(38, 10) AS prior_tariff
    FROM named_slots s
)
SELECT *, 100 * (new_tariff - prior_tariff)::DOUBLE / nullif(prior_tariff, 0) AS change_pct
FROM sides
