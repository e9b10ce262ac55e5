-- uses: profiled_facts
SELECT * EXCLUDE (profile) FROM profiled_facts WHERE profile = 'general'
