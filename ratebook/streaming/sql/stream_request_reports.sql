-- uses: report_rows
SELECT request_id, block, count(*) AS row_count FROM report_rows GROUP BY ALL
