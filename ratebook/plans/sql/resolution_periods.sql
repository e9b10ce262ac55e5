-- uses: act_labels
WITH dates AS (
    SELECT agent_id, effective_date AS valid_from,
        string_agg(DISTINCT resolution, '; ' ORDER BY resolution) AS resolutions,
        bool_or(act_type IS NULL OR lower(rtrim(act_type, ' ')) = 'ordinário') AS ordinary
    FROM act_labels
    WHERE agent_id IS NOT NULL AND effective_date IS NOT NULL
    GROUP BY ALL
)
SELECT agent_id, valid_from,
    (
        SELECT min(later.valid_from) FROM dates later
        WHERE later.agent_id = d.agent_id AND later.valid_from > d.valid_from
    ) AS valid_until,
    resolutions, ordinary
FROM dates d
