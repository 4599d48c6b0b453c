SELECT Id AS encounter_id,
       CASE WHEN regexp_replace(PAYER_COVERAGE, '^\s+|\s+$', '', 'g') <> '' THEN PAYER_COVERAGE END AS payer_coverage_text,
       CASE WHEN regexp_replace(PAYER, '^\s+|\s+$', '', 'g') <> '' THEN PAYER END AS payer_id
FROM encounters
