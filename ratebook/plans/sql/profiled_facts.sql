-- Each fact once for every profile that it passes.
SELECT p.profile, f.*
FROM facts f, (SELECT DISTINCT profile FROM code_profiles) p
WHERE (p.profile, 'nature', nature) IN (FROM code_profiles)
    AND (p.profile, 'nature_detail', nature_detail) IN (FROM code_profiles)
    AND (p.profile, 'det1', det1) IN (FROM code_profiles)
    AND (p.profile, 'det2', det2) IN (FROM code_profiles)
    AND (p.profile, 'det3', det3) IN (FROM code_profiles)
    AND (p.profile, 'tariff_group', tariff_group) IN (FROM code_profiles)
    AND (p.profile, 'group_detail', group_detail) IN (FROM code_profiles)
    AND (p.profile, 'tariff_type', tariff_type) IN (FROM code_profiles)
    AND (p.profile, 'subgroup', subgroup) IN (FROM code_profiles)
    AND (p.profile, 'time_band', time_band) IN (FROM code_profiles)
    AND (p.profile, 'unit', unit) IN (FROM code_profiles)
    AND (p.profile, 'consumer_unit', consumer_unit) IN (FROM code_profiles)
