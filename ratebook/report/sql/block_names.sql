SELECT unnest([
    'process_facts', 'latest_uploads', 'financial_components', 'b1_resolutions',
    'prior_b1_tariffs', 'agent_petitions', 'current_network_tariffs'
]) AS block
