SELECT agent_id, process_date, registered_at, version,
    lag(version) OVER (
        PARTITION BY agent_id, process_date ORDER BY registered_at, version
    ) AS previous_version,
    CASE WHEN version = previous_version THEN 'repeat'
        WHEN version < previous_version THEN 'backward' ELSE 'gap' END AS fault
FROM (SELECT DISTINCT * FROM uploads WHERE COLUMNS(*) IS NOT NULL AND version < 100)
QUALIFY version <> previous_version + 1
