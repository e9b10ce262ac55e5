-- uses: b1_list_facts
WITH agents AS (
    SELECT req_year, agent_id, amount FROM b1_list_facts
    WHERE amount IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY req_year, agent_id ORDER BY registered_at DESC NULLS LAST, amount DESC
    ) = 1
)
SELECT *, rank() OVER (same_year ORDER BY amount DESC) AS tariff_rank,
    count(*) OVER same_year AS agent_count,
    amount::DOUBLE / nullif(avg(amount) OVER same_year, 0) AS ratio_to_mean
FROM agents
WINDOW same_year AS (PARTITION BY req_year)
