SELECT agent_id, month(process_date)::INT AS month, count(*) AS fact_rows FROM facts GROUP BY ALL
