-- Product hierarchy members: category, then product.
SELECT m_product_id, m_product_category_id, category_name AS category_label, value || ' ' || name AS product_label
FROM m_product
