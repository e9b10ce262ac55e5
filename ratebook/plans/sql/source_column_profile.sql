WITH cells AS (
    SELECT 'facts' AS table_name, *
    FROM (SELECT [COLUMNS(*)::VARCHAR] FROM facts)
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'uploads' AS table_name, *
    FROM (SELECT [COLUMNS(*)::VARCHAR] FROM uploads)
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'acts' AS table_name, *
    FROM (SELECT [COLUMNS(*)::VARCHAR] FROM acts)
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'applied_tariffs' AS table_name, *
    FROM (SELECT [COLUMNS(*)::VARCHAR] FROM applied_tariffs)
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'petitions' AS table_name, *
    FROM (SELECT [COLUMNS(*)::VARCHAR] FROM petitions)
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'network_tariffs' AS table_name, *
    FROM (SELECT [COLUMNS(*)::VARCHAR] FROM network_tariffs)
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
), declared AS (
    SELECT table_name, column_name FROM information_schema.columns
    WHERE table_name IN (
        'facts', 'uploads', 'acts', 'applied_tariffs', 'petitions', 'network_tariffs'
    )
)
SELECT table_name, column_name, count(cell) AS row_count,
    count(cell) - count(cell[1]) AS null_count, count(DISTINCT cell[1]) AS distinct_count
FROM declared LEFT JOIN cells USING (table_name, column_name)
GROUP BY ALL
