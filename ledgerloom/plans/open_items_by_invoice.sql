-- Balance per invoice over the enriched facts, blank when exactly zero.
-- uses: facts
SELECT i.c_invoice_id, i.documentno || ' (' || strftime(i.dateacct, '%d.%m.%Y') || ')' AS label,
       sum(f.amtacctcr) AS credit, sum(f.amtacctdr) AS debit, sum(f.amtacctcr) - sum(f.amtacctdr) AS balance,
       nullif(sum(f.amtacctcr) - sum(f.amtacctdr), 0) AS open_balance
FROM facts f JOIN c_invoice i ON i.c_invoice_id = f.c_invoice_id
GROUP BY i.c_invoice_id, i.documentno, i.dateacct
