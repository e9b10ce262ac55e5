SELECT agent_id, year(process_date)::INT AS year, count(*) AS fact_rows FROM facts GROUP BY ALL
