WITH votes AS (
    SELECT agent_id, process_date, lower(rtrim(agent_name, ' ')) AS name, count(*) AS n
    FROM facts
    WHERE agent_id IS NOT NULL AND process_date IS NOT NULL AND agent_name IS NOT NULL
    GROUP BY ALL
), winners AS (
    FROM votes
    QUALIFY row_number() OVER (PARTITION BY agent_id, process_date ORDER BY n DESC, name) = 1
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY agent_id ORDER BY process_date)
        - row_number() OVER (PARTITION BY agent_id, name ORDER BY process_date) AS island
    FROM winners
), runs AS (
    SELECT agent_id, name, min(process_date) AS valid_from, count(*) AS process_count
    FROM islands GROUP BY agent_id, name, island
)
SELECT agent_id, valid_from,
    lead(valid_from) OVER (PARTITION BY agent_id ORDER BY valid_from) AS valid_until,
    name AS agent_name, process_count
FROM runs
