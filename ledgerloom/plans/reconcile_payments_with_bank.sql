-- uses: facts
SELECT c_payment_id, account_id,
       CAST(sum(amtacctcr - amtacctdr) FILTER (ad_table_id = 540335) AS DECIMAL(35, 6)) AS payment_balance,
       CAST(sum(amtacctcr - amtacctdr) FILTER (ad_table_id = 540735) AS DECIMAL(35, 6)) AS allocation_balance,
       CAST(sum(amtacctcr - amtacctdr) FILTER (ad_table_id = 540392) AS DECIMAL(35, 6)) AS bank_balance,
       CAST(sum(amtacctcr - amtacctdr) AS DECIMAL(35, 6)) AS open_balance
FROM facts
WHERE c_payment_id <> 100
GROUP BY ALL
HAVING sum(amtacctcr - amtacctdr) <> 0
