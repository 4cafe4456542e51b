-- Partners whose postings do not net to zero.
WITH f AS (
    SELECT DISTINCT fact_acct_id, coalesce(c_bpartner_id, 100) AS bp, amtacctcr, amtacctdr FROM fact_acct
)
SELECT p.c_bpartner_id, p.name || '_' || p.value AS label, sum(amtacctcr) AS credit, sum(amtacctdr) AS debit,
       sum(amtacctcr) - sum(amtacctdr) AS open_balance
FROM f JOIN c_bpartner p ON p.c_bpartner_id = f.bp
GROUP BY p.c_bpartner_id, p.name, p.value
HAVING sum(amtacctcr) - sum(amtacctdr) <> 0
