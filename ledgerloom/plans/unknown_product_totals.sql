-- Totals per product with one unknown member for missing or unknown products.
WITH f AS (
    SELECT DISTINCT fact_acct_id, m_product_id, amtacctcr, amtacctdr FROM fact_acct
),
j AS (
    SELECT p.m_product_id AS pid, p.m_product_id IS NULL AS is_unknown, amtacctcr, amtacctdr
    FROM f LEFT JOIN m_product p ON p.m_product_id = f.m_product_id
)
SELECT pid AS m_product_id, is_unknown, count(*) AS postings, sum(amtacctcr) AS credit, sum(amtacctdr) AS debit,
       sum(amtacctcr) - sum(amtacctdr) AS balance
FROM j GROUP BY pid, is_unknown
