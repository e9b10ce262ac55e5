WITH tests(table_name, column_name, expected) AS (
    VALUES ('acts', 'act_type', 'Ordinário'),
        ('applied_tariffs', 'tariff_base', 'Tarifa de Aplicação'),
        ('applied_tariffs', 'subgroup_name', 'b1'),
        ('applied_tariffs', 'modality', 'convencional'),
        ('applied_tariffs', 'class_name', 'residencial'),
        ('applied_tariffs', 'subclass_name', 'residencial'),
        ('applied_tariffs', 'detail', 'não se aplica')
), cells AS (
    SELECT 'act_type' AS column_name, act_type AS spelling FROM acts
    UNION ALL
    SELECT column_name, spelling FROM applied_tariffs UNPIVOT (
        spelling FOR column_name IN (
            tariff_base, subgroup_name, modality, class_name, subclass_name, detail
        )
    )
)
SELECT table_name, column_name, expected, spelling, count(*) AS row_count
FROM tests JOIN cells USING (column_name)
WHERE lower(rtrim(spelling, ' ')) <> lower(expected)
    AND strip_accents(lower(regexp_replace(spelling, '[\s\pZ]', '', 'g')))
        = strip_accents(lower(replace(expected, ' ', '')))
GROUP BY ALL
