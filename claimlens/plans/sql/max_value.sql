SELECT TYPE AS type, max(NOTES) AS max_notes, max(FROMDATE) AS max_fromdate FROM claims_transactions GROUP BY TYPE
