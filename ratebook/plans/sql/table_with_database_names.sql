SELECT agent_id AS "IdAgente", ref_year AS "AnoRef", event_code AS evento,
    tariff_base AS "BaseTarifária", subgroup_name AS "SUBGRUPO", modality AS modalidade,
    class_name AS classe, subclass_name AS "SUBCLASSE", detail AS detalhe, tusd AS "TUSD",
    te AS "TE"
FROM applied_tariffs
