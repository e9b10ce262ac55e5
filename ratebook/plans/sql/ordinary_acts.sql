SELECT * FROM acts WHERE act_type IS NULL OR lower(rtrim(act_type, ' ')) = 'ordinário'
