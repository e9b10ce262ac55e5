WITH cells AS (
    FROM (SELECT row_number() OVER () AS fact, * FROM facts)
    UNPIVOT INCLUDE NULLS (code FOR dimension IN (
        nature, nature_detail, det1, det2, det3, tariff_group,
        group_detail, tariff_type, subgroup, time_band, unit, consumer_unit
    ))
), failures AS (
    SELECT dimension, code, count(*) OVER (PARTITION BY fact) AS causes
    FROM cells ANTI JOIN (FROM code_profiles WHERE profile = 'general') USING (dimension, code)
)
SELECT dimension, code, count(*) AS failed_rows, count(*) FILTER (causes = 1) AS sole_cause_rows
FROM failures
GROUP BY ALL
