-- uses: profiled_facts
WITH years AS (
    SELECT year(process_date)::INT AS year, count(*) AS fact_rows
    FROM facts WHERE process_date IS NOT NULL GROUP BY ALL
), passed AS (
    SELECT profile, year(process_date)::INT AS year, count(*) AS n,
        count(DISTINCT agent_id) AS agents
    FROM profiled_facts GROUP BY ALL
)
SELECT profile, year, fact_rows, coalesce(n, 0) AS passed_rows,
    coalesce(agents, 0) AS passed_agents, passed_rows / fact_rows AS passed_share
FROM (SELECT DISTINCT profile, year, fact_rows FROM code_profiles, years)
LEFT JOIN passed USING (profile, year)
