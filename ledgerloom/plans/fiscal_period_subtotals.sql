-- Fiscal calendar: per period (numbered by start date within its year), per year, in total.
WITH f AS (
    SELECT DISTINCT fact_acct_id, c_period_id, amtacctcr, amtacctdr FROM fact_acct
),
p AS (
    SELECT *, row_number() OVER (PARTITION BY c_year_id ORDER BY startdate, c_period_id) AS position FROM c_period
),
j AS (
    SELECT f.amtacctcr, f.amtacctdr, p.c_period_id, p.c_year_id, p.fiscalyear, p.name, p.position
    FROM f JOIN p ON p.c_period_id = f.c_period_id
)
SELECT 'period' AS level, c_year_id, c_period_id, max(name) AS label, CAST(max(position) AS INTEGER) AS position,
       sum(amtacctcr) AS credit, sum(amtacctdr) AS debit, sum(amtacctcr) - sum(amtacctdr) AS balance
FROM j GROUP BY c_year_id, c_period_id
UNION ALL
SELECT 'year', c_year_id, NULL, max(fiscalyear), NULL, sum(amtacctcr), sum(amtacctdr), sum(amtacctcr) - sum(amtacctdr)
FROM j GROUP BY c_year_id
UNION ALL
SELECT 'all', NULL, NULL, 'All', NULL, sum(amtacctcr), sum(amtacctdr), sum(amtacctcr) - sum(amtacctdr) FROM f
