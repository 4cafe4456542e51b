-- Distinct postings per load state and document type.
WITH f AS (SELECT DISTINCT fact_acct_id, accountingfactsstatus, ad_table_id FROM fact_acct)
SELECT accountingfactsstatus AS state, ad_table_id, count(*) AS postings, min(fact_acct_id) AS first_id,
       max(fact_acct_id) AS last_id
FROM f GROUP BY accountingfactsstatus, ad_table_id
