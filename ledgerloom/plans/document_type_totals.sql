-- Postings, distinct documents and measures per document type.
WITH f AS (
    SELECT DISTINCT fact_acct_id, ad_table_id, record_id, amtacctcr, amtacctdr FROM fact_acct
)
SELECT ad_table_id, count(*) AS postings, count(DISTINCT record_id) AS documents, sum(amtacctcr) AS credit,
       sum(amtacctdr) AS debit, sum(amtacctcr) - sum(amtacctdr) AS balance
FROM f GROUP BY ad_table_id
