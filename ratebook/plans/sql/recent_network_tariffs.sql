SELECT * FROM network_tariffs WHERE ref_year IN (2022, 2023)
