SELECT account_id,
       row_number() OVER w AS position,
       fact_acct_id, dateacct, amtacctcr AS credit, amtacctdr AS debit,
       CAST(sum(amtacctcr - amtacctdr) OVER (w ROWS UNBOUNDED PRECEDING) AS DECIMAL(35, 6)) AS balance
FROM (SELECT DISTINCT fact_acct_id, account_id, dateacct, amtacctcr, amtacctdr FROM fact_acct)
WINDOW w AS (PARTITION BY account_id ORDER BY dateacct, fact_acct_id)
