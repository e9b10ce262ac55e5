SELECT * FROM network_tariffs WHERE contains(tariff_code, '050100101')
