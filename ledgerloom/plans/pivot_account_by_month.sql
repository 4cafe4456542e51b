-- Balance per account with the twelve months of 2025 as columns.
WITH f AS (
    SELECT DISTINCT fact_acct_id, account_id, month(dateacct) AS m, amtacctcr, amtacctdr
    FROM fact_acct
    WHERE dateacct >= TIMESTAMP '2025-01-01' AND dateacct < TIMESTAMP '2026-01-01'
)
SELECT f.account_id, max(a.value || ' ' || a.name) AS label,
       sum(amtacctcr) FILTER (WHERE m = 1) - sum(amtacctdr) FILTER (WHERE m = 1) AS m01,
       sum(amtacctcr) FILTER (WHERE m = 2) - sum(amtacctdr) FILTER (WHERE m = 2) AS m02,
       sum(amtacctcr) FILTER (WHERE m = 3) - sum(amtacctdr) FILTER (WHERE m = 3) AS m03,
       sum(amtacctcr) FILTER (WHERE m = 4) - sum(amtacctdr) FILTER (WHERE m = 4) AS m04,
       sum(amtacctcr) FILTER (WHERE m = 5) - sum(amtacctdr) FILTER (WHERE m = 5) AS m05,
       sum(amtacctcr) FILTER (WHERE m = 6) - sum(amtacctdr) FILTER (WHERE m = 6) AS m06,
       sum(amtacctcr) FILTER (WHERE m = 7) - sum(amtacctdr) FILTER (WHERE m = 7) AS m07,
       sum(amtacctcr) FILTER (WHERE m = 8) - sum(amtacctdr) FILTER (WHERE m = 8) AS m08,
       sum(amtacctcr) FILTER (WHERE m = 9) - sum(amtacctdr) FILTER (WHERE m = 9) AS m09,
       sum(amtacctcr) FILTER (WHERE m = 10) - sum(amtacctdr) FILTER (WHERE m = 10) AS m10,
       sum(amtacctcr) FILTER (WHERE m = 11) - sum(amtacctdr) FILTER (WHERE m = 11) AS m11,
       sum(amtacctcr) FILTER (WHERE m = 12) - sum(amtacctdr) FILTER (WHERE m = 12) AS m12,
       sum(amtacctcr) - sum(amtacctdr) AS total
FROM f LEFT JOIN c_elementvalue a ON a.c_elementvalue_id = f.account_id
GROUP BY f.account_id
