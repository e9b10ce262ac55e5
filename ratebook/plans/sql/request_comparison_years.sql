SELECT DISTINCT request_id, req_year, TRY_CAST(req_year::BIGINT - 1 AS INT) AS prior_year
FROM requests
