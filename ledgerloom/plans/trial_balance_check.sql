-- Trial balance per accounting schema and calendar year.
WITH f AS (
    SELECT DISTINCT fact_acct_id, c_acctschema_id, year(dateacct) AS y, amtacctcr, amtacctdr FROM fact_acct
)
SELECT c_acctschema_id, CAST(y AS INTEGER) AS year, count(*) AS postings, sum(amtacctdr) AS debit,
       sum(amtacctcr) AS credit, sum(amtacctdr) - sum(amtacctcr) AS difference
FROM f GROUP BY c_acctschema_id, y
