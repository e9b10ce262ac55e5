-- uses: b1_resolutions
SELECT request_id,
    row_number() OVER (
        PARTITION BY request_id
        ORDER BY agent_name NULLS FIRST, year, agent_id, agent_alt_id, amount NULLS FIRST,
            resolution
    ) - 1 AS row_index,
    * EXCLUDE (request_id)
FROM b1_resolutions
