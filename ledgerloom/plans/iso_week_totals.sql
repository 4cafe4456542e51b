-- ISO weeks grouped under calendar years.
WITH f AS (
    SELECT DISTINCT fact_acct_id, CAST(dateacct AS DATE) AS d, amtacctcr, amtacctdr FROM fact_acct
)
SELECT year(d) AS year, weekofyear(d) AS week, CAST(count(DISTINCT d) AS INTEGER) AS days,
       sum(amtacctcr) AS credit, sum(amtacctdr) AS debit, sum(amtacctcr) - sum(amtacctdr) AS balance
FROM f GROUP BY year(d), weekofyear(d)
