SELECT Id AS encounter_id, PATIENT AS patient_id, START AS start_text, ENCOUNTERCLASS AS encounter_class FROM encounters
