SELECT * FROM applied_tariffs
WHERE lower(rtrim(tariff_base, ' ')) = 'tarifa de aplicação'
    AND lower(rtrim(subgroup_name, ' ')) = 'b1'
    AND lower(rtrim(modality, ' ')) = 'convencional'
    AND lower(rtrim(class_name, ' ')) = 'residencial'
    AND lower(rtrim(subclass_name, ' ')) = 'residencial'
    AND lower(rtrim(detail, ' ')) = 'não se aplica'
