-- Integrity violations of a fact table built from the ledger as delivered: only repeated deliveries.
SELECT 'duplicate_posting' AS kind, fact_acct_id AS id, CAST(count(*) AS VARCHAR) AS detail
FROM fact_acct GROUP BY fact_acct_id HAVING count(*) > 1
UNION ALL
SELECT DISTINCT 'bad_state', fact_acct_id, accountingfactsstatus
FROM fact_acct WHERE accountingfactsstatus IS NOT NULL AND accountingfactsstatus NOT IN ('S', 'P', 'U')
