-- Date hierarchy roll-up: per day, month, year and in total.
WITH f AS (
    SELECT DISTINCT fact_acct_id, CAST(dateacct AS DATE) AS d, amtacctcr, amtacctdr FROM fact_acct
)
SELECT 'day' AS level, year(d) AS year, month(d) AS month, day(d) AS day,
       sum(amtacctcr) AS credit, sum(amtacctdr) AS debit, sum(amtacctcr) - sum(amtacctdr) AS balance
FROM f GROUP BY year(d), month(d), day(d)
UNION ALL
SELECT 'month', year(d), month(d), NULL, sum(amtacctcr), sum(amtacctdr), sum(amtacctcr) - sum(amtacctdr)
FROM f GROUP BY year(d), month(d)
UNION ALL
SELECT 'year', year(d), NULL, NULL, sum(amtacctcr), sum(amtacctdr), sum(amtacctcr) - sum(amtacctdr)
FROM f GROUP BY year(d)
UNION ALL
SELECT 'all', NULL, NULL, NULL, sum(amtacctcr), sum(amtacctdr), sum(amtacctcr) - sum(amtacctdr) FROM f
