SELECT e.Id AS encounter_id, e.PAYER AS payer_id, p.NAME AS payer_name, p.OWNERSHIP AS ownership
FROM encounters e LEFT JOIN payers p ON e.PAYER = p.Id
