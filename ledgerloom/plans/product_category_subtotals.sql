-- Product hierarchy: per product, per product category and in total.
WITH f AS (
    SELECT DISTINCT fact_acct_id, m_product_id, amtacctcr, amtacctdr FROM fact_acct
),
j AS (
    SELECT f.*, p.m_product_id AS pid, p.m_product_category_id, p.category_name, p.value || ' ' || p.name AS plabel
    FROM f LEFT JOIN m_product p ON p.m_product_id = f.m_product_id
)
SELECT 'product' AS level, m_product_category_id, pid AS m_product_id, max(plabel) AS label,
       sum(amtacctcr) AS credit, sum(amtacctdr) AS debit, sum(amtacctcr) - sum(amtacctdr) AS balance
FROM j WHERE pid IS NOT NULL GROUP BY m_product_category_id, pid
UNION ALL
SELECT 'category', m_product_category_id, NULL, max(category_name), sum(amtacctcr), sum(amtacctdr),
       sum(amtacctcr) - sum(amtacctdr)
FROM j WHERE pid IS NOT NULL GROUP BY m_product_category_id
UNION ALL
SELECT 'all', NULL, NULL, 'All', sum(amtacctcr), sum(amtacctdr), sum(amtacctcr) - sum(amtacctdr) FROM f
