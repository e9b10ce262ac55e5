-- uses: block_names, report_rows
SELECT block, count(request_id) AS row_count, sum(value) AS value_sum
FROM block_names LEFT JOIN report_rows USING (block)
GROUP BY ALL
