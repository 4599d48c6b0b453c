SELECT Id AS encounter_id, substr(START, 1, 4) AS year FROM encounters
