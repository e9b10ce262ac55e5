WITH classes AS (
    SELECT ref_year, lower(rtrim(tariff_base, ' ')) AS tariff_base,
        lower(rtrim(subgroup_name, ' ')) AS subgroup_name, lower(rtrim(modality, ' ')) AS modality,
        agent_id, tusd, te, (tusd + te)::DECIMAL(38, 10) AS total
    FROM (SELECT DISTINCT * FROM applied_tariffs WHERE event_code = 0)
)
SELECT ref_year, tariff_base, subgroup_name, modality, count(*) AS tariff_count,
    count(DISTINCT agent_id) AS agent_count, avg(tusd) AS mean_tusd, avg(te) AS mean_te,
    min(total) AS min_total, median(2 * total)::DOUBLE / 2 AS median_total, max(total) AS max_total
FROM classes
WHERE COLUMNS(*) IS NOT NULL
GROUP BY ALL
