-- uses: b1_values, residential_applied_tariffs
WITH totals AS (
    SELECT agent_id, ref_year AS year, max(tusd + te)::DECIMAL(38, 10) AS published
    FROM residential_applied_tariffs
    WHERE event_code = 0 AND agent_id IS NOT NULL AND ref_year IS NOT NULL
    GROUP BY ALL
    HAVING published IS NOT NULL
)
SELECT agent_id, year, amount AS calculated, published, amount - published AS difference,
    CASE WHEN published IS NULL THEN 'unpublished' WHEN amount IS NULL THEN 'uncalculated'
        WHEN amount = published THEN 'match' ELSE 'differs' END AS status
FROM (SELECT *, year(process_date)::INT AS year FROM b1_values)
FULL JOIN totals USING (agent_id, year)
QUALIFY row_number() OVER (
    PARTITION BY agent_id, year ORDER BY abs(amount - published), process_date DESC
) = 1
