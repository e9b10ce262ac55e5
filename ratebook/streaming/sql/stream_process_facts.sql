-- uses: process_facts
SELECT * FROM process_facts
