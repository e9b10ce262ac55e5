SELECT *, concat('REH ', act_number, '/', right(act_ref, 4)) AS resolution FROM acts
