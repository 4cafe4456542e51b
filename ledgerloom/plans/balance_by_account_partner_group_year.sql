-- Cube cells: posting account x partner group x calendar year.
WITH f AS (
    SELECT DISTINCT fact_acct_id, account_id, coalesce(c_bpartner_id, 100) AS bp, year(dateacct) AS y,
           amtacctcr, amtacctdr
    FROM fact_acct
)
SELECT f.account_id, p.c_bp_group_id, CAST(f.y AS INTEGER) AS year, sum(amtacctcr) AS credit,
       sum(amtacctdr) AS debit, sum(amtacctcr) - sum(amtacctdr) AS balance,
       nullif(sum(amtacctcr) - sum(amtacctdr), 0) AS open_balance
FROM f JOIN c_bpartner p ON p.c_bpartner_id = f.bp
GROUP BY f.account_id, p.c_bp_group_id, f.y
