-- Every product category crossed with every posting year.
WITH f AS (
    SELECT DISTINCT fact_acct_id, m_product_id, year(dateacct) AS y, amtacctcr, amtacctdr FROM fact_acct
),
cats AS (SELECT DISTINCT m_product_category_id FROM m_product),
years AS (SELECT DISTINCT y FROM f),
c AS (
    SELECT p.m_product_category_id, f.y, count(*) AS n, sum(amtacctcr) AS cr, sum(amtacctdr) AS dr
    FROM f JOIN m_product p ON p.m_product_id = f.m_product_id
    GROUP BY p.m_product_category_id, f.y
)
SELECT cats.m_product_category_id, CAST(years.y AS INTEGER) AS year, coalesce(c.n, 0) AS postings,
       c.cr AS credit, c.dr AS debit, c.cr - c.dr AS balance
FROM cats CROSS JOIN years
LEFT JOIN c ON c.m_product_category_id = cats.m_product_category_id AND c.y = years.y
