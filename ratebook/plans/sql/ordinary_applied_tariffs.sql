SELECT * FROM applied_tariffs WHERE event_code = 0
