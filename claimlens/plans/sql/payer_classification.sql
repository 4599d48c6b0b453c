SELECT Id AS payer_id, NAME AS payer_name,
       CASE WHEN NAME = 'NO_INSURANCE' THEN 'Uninsured'
            WHEN OWNERSHIP = 'GOVERNMENT' THEN 'Government'
            ELSE 'Private' END AS payer_type
FROM payers
