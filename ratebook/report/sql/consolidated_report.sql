-- uses: valid_request_blocks, report_rows
SELECT request_id, block, count(content) AS row_count, sum(value) AS value_sum
FROM valid_request_blocks LEFT JOIN report_rows USING (request_id, block)
GROUP BY ALL
