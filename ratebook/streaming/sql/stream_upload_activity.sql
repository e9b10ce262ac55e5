SELECT registered_at::DATE AS upload_date, count(*) AS upload_count,
    count(*) FILTER (version < 100) AS eligible_count,
    count(*) FILTER (process_date < registered_at::DATE) AS overdue_count
FROM (SELECT DISTINCT * FROM uploads WHERE registered_at IS NOT NULL)
GROUP BY ALL
