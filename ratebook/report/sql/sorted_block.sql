-- uses: latest_uploads
SELECT request_id,
    row_number() OVER (
        PARTITION BY request_id ORDER BY slot, agent_id, version NULLS FIRST, registered_at
    ) - 1 AS row_index,
    * EXCLUDE (request_id)
FROM latest_uploads
