-- uses: act_labels
SELECT f.agent_id, process_date, nature, nature_detail, det1, det2, det3, tariff_group,
    group_detail, tariff_type, subgroup, time_band, unit, consumer_unit, amount, act_type,
    resolution
FROM facts f JOIN act_labels a ON a.agent_id = f.agent_id AND effective_date = process_date
