SELECT DISTINCT request_id, req_year, req_month FROM requests
