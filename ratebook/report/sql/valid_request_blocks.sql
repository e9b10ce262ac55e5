-- uses: request_validation, block_names
SELECT request_id, block FROM request_validation, block_names WHERE status = 'valid'
