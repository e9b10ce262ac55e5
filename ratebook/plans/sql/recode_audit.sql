WITH pairs(old_code, new_code) AS (VALUES (69, 1000041), (396, 1000042), (5216, 1000040)),
listed AS (SELECT dimension, code FROM code_profiles WHERE profile = 'general'),
lines AS (
    SELECT * EXCLUDE (agent_name, agent_alt_id, consumer_unit, amount, registered_at),
        count(*) FILTER (consumer_unit = old_code) AS under_old,
        count(*) FILTER (consumer_unit = new_code) AS under_new
    FROM facts JOIN pairs ON consumer_unit IN (old_code, new_code)
    WHERE agent_id IS NOT NULL AND process_date IS NOT NULL
        AND ('nature', nature) IN (FROM listed)
        AND ('nature_detail', nature_detail) IN (FROM listed)
        AND ('det1', det1) IN (FROM listed)
        AND ('det2', det2) IN (FROM listed)
        AND ('det3', det3) IN (FROM listed)
        AND ('tariff_group', tariff_group) IN (FROM listed)
        AND ('group_detail', group_detail) IN (FROM listed)
        AND ('tariff_type', tariff_type) IN (FROM listed)
        AND ('subgroup', subgroup) IN (FROM listed)
        AND ('time_band', time_band) IN (FROM listed)
        AND ('unit', unit) IN (FROM listed)
    GROUP BY ALL
)
SELECT agent_id, process_date, old_code, new_code, sum(under_old)::BIGINT AS old_rows,
    sum(under_new)::BIGINT AS new_rows,
    count(*) FILTER (under_old > 0 AND under_new > 0) AS shared_lines
FROM lines
GROUP BY ALL
