-- The network tariffs of the kind that the report shows.
-- uses: network_tariffs_of_code_family
SELECT * FROM network_tariffs_of_code_family
WHERE time_band IN (1, 2, 4) AND unit1 IN (2, 3) AND unit2 = 2 AND unit3 IN (2, 3) AND base_code = 5
