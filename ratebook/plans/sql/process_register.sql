-- uses: process_traces
SELECT agent_id, process_date,
    count(*) FILTER (t.stage = 'petitioned') AS petition_rows,
    count(*) FILTER (t.stage = 'uploaded') AS upload_rows,
    count(*) FILTER (t.stage = 'calculated') AS fact_rows,
    count(*) FILTER (t.stage = 'published') AS act_rows,
    arg_max(
        t.stage, list_position(['petitioned', 'uploaded', 'calculated', 'published'], t.stage)
    ) AS stage
FROM process_traces t
GROUP BY agent_id, process_date
