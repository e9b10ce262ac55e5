-- uses: agent_petitions
SELECT * FROM agent_petitions
