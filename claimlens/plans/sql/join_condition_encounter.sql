SELECT c.CODE AS snomed_code, e.Id AS encounter_id, e.ENCOUNTERCLASS AS encounter_class
FROM conditions c JOIN encounters e ON c.ENCOUNTER = e.Id
