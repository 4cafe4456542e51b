-- Printable text of listed goods lines: half-even rounding, '.' decimal point, ',' grouping.
WITH g AS (
    SELECT c_order_mfgwarehouse_report_id, CAST(row_number() OVER (PARTITION BY c_order_mfgwarehouse_report_id ORDER BY line NULLS LAST, productname NULLS LAST, attributes NULLS LAST, uomsymbol NULLS LAST, pricelist NULLS LAST, priceactual NULLS LAST, container NULLS LAST, capacity NULLS LAST, productvalue NULLS LAST, ean NULLS LAST, qtyentered NULLS LAST, qtyenteredtu NULLS LAST) AS INTEGER) AS position,
           pricelist, priceactual, capacity, qtyentered, qtyenteredtu
    FROM checkup_line WHERE linetype = 'G'
)
SELECT c_order_mfgwarehouse_report_id, position,
       CASE WHEN pricelist = 0 THEN NULL ELSE CASE WHEN (pricelist) IS NULL THEN NULL ELSE (CASE WHEN CAST((CASE WHEN (pricelist) * 100 - floor((pricelist) * 100) > 0.5 THEN floor((pricelist) * 100) + 1 WHEN (pricelist) * 100 - floor((pricelist) * 100) < 0.5 THEN floor((pricelist) * 100) WHEN CAST(floor((pricelist) * 100) AS HUGEINT) % 2 = 0 THEN floor((pricelist) * 100) ELSE floor((pricelist) * 100) + 1 END) AS HUGEINT) < 0 THEN '-' ELSE '' END) || CAST((abs(CAST((CASE WHEN (pricelist) * 100 - floor((pricelist) * 100) > 0.5 THEN floor((pricelist) * 100) + 1 WHEN (pricelist) * 100 - floor((pricelist) * 100) < 0.5 THEN floor((pricelist) * 100) WHEN CAST(floor((pricelist) * 100) AS HUGEINT) % 2 = 0 THEN floor((pricelist) * 100) ELSE floor((pricelist) * 100) + 1 END) AS HUGEINT)) // 100) AS VARCHAR) || '.' || lpad(CAST(abs(CAST((CASE WHEN (pricelist) * 100 - floor((pricelist) * 100) > 0.5 THEN floor((pricelist) * 100) + 1 WHEN (pricelist) * 100 - floor((pricelist) * 100) < 0.5 THEN floor((pricelist) * 100) WHEN CAST(floor((pricelist) * 100) AS HUGEINT) % 2 = 0 THEN floor((pricelist) * 100) ELSE floor((pricelist) * 100) + 1 END) AS HUGEINT)) % 100 AS VARCHAR), 2, '0') END END AS pricelist_text,
       CASE WHEN (priceactual) IS NULL THEN NULL ELSE (CASE WHEN CAST((CASE WHEN (priceactual) * 1000 - floor((priceactual) * 1000) > 0.5 THEN floor((priceactual) * 1000) + 1 WHEN (priceactual) * 1000 - floor((priceactual) * 1000) < 0.5 THEN floor((priceactual) * 1000) WHEN CAST(floor((priceactual) * 1000) AS HUGEINT) % 2 = 0 THEN floor((priceactual) * 1000) ELSE floor((priceactual) * 1000) + 1 END) AS HUGEINT) < 0 THEN '-' ELSE '' END) || CAST((abs(CAST((CASE WHEN (priceactual) * 1000 - floor((priceactual) * 1000) > 0.5 THEN floor((priceactual) * 1000) + 1 WHEN (priceactual) * 1000 - floor((priceactual) * 1000) < 0.5 THEN floor((priceactual) * 1000) WHEN CAST(floor((priceactual) * 1000) AS HUGEINT) % 2 = 0 THEN floor((priceactual) * 1000) ELSE floor((priceactual) * 1000) + 1 END) AS HUGEINT)) // 1000) AS VARCHAR) || '.' || lpad(CAST(abs(CAST((CASE WHEN (priceactual) * 1000 - floor((priceactual) * 1000) > 0.5 THEN floor((priceactual) * 1000) + 1 WHEN (priceactual) * 1000 - floor((priceactual) * 1000) < 0.5 THEN floor((priceactual) * 1000) WHEN CAST(floor((priceactual) * 1000) AS HUGEINT) % 2 = 0 THEN floor((priceactual) * 1000) ELSE floor((priceactual) * 1000) + 1 END) AS HUGEINT)) % 1000 AS VARCHAR), 3, '0') END AS priceactual_text,
       CASE WHEN (capacity) IS NULL THEN NULL ELSE (CASE WHEN CAST((CASE WHEN (capacity) * 100 - floor((capacity) * 100) > 0.5 THEN floor((capacity) * 100) + 1 WHEN (capacity) * 100 - floor((capacity) * 100) < 0.5 THEN floor((capacity) * 100) WHEN CAST(floor((capacity) * 100) AS HUGEINT) % 2 = 0 THEN floor((capacity) * 100) ELSE floor((capacity) * 100) + 1 END) AS HUGEINT) < 0 THEN '-' ELSE '' END) || CAST((abs(CAST((CASE WHEN (capacity) * 100 - floor((capacity) * 100) > 0.5 THEN floor((capacity) * 100) + 1 WHEN (capacity) * 100 - floor((capacity) * 100) < 0.5 THEN floor((capacity) * 100) WHEN CAST(floor((capacity) * 100) AS HUGEINT) % 2 = 0 THEN floor((capacity) * 100) ELSE floor((capacity) * 100) + 1 END) AS HUGEINT)) // 100) AS VARCHAR) || CASE WHEN rtrim(lpad(CAST(abs(CAST((CASE WHEN (capacity) * 100 - floor((capacity) * 100) > 0.5 THEN floor((capacity) * 100) + 1 WHEN (capacity) * 100 - floor((capacity) * 100) < 0.5 THEN floor((capacity) * 100) WHEN CAST(floor((capacity) * 100) AS HUGEINT) % 2 = 0 THEN floor((capacity) * 100) ELSE floor((capacity) * 100) + 1 END) AS HUGEINT)) % 100 AS VARCHAR), 2, '0'), '0') = '' THEN '' ELSE '.' || rtrim(lpad(CAST(abs(CAST((CASE WHEN (capacity) * 100 - floor((capacity) * 100) > 0.5 THEN floor((capacity) * 100) + 1 WHEN (capacity) * 100 - floor((capacity) * 100) < 0.5 THEN floor((capacity) * 100) WHEN CAST(floor((capacity) * 100) AS HUGEINT) % 2 = 0 THEN floor((capacity) * 100) ELSE floor((capacity) * 100) + 1 END) AS HUGEINT)) % 100 AS VARCHAR), 2, '0'), '0') END END AS capacity_text,
       CASE WHEN (qtyentered) IS NULL THEN NULL ELSE (CASE WHEN CAST((CASE WHEN (qtyentered) * 100 - floor((qtyentered) * 100) > 0.5 THEN floor((qtyentered) * 100) + 1 WHEN (qtyentered) * 100 - floor((qtyentered) * 100) < 0.5 THEN floor((qtyentered) * 100) WHEN CAST(floor((qtyentered) * 100) AS HUGEINT) % 2 = 0 THEN floor((qtyentered) * 100) ELSE floor((qtyentered) * 100) + 1 END) AS HUGEINT) < 0 THEN '-' ELSE '' END) || format('{:,}', (abs(CAST((CASE WHEN (qtyentered) * 100 - floor((qtyentered) * 100) > 0.5 THEN floor((qtyentered) * 100) + 1 WHEN (qtyentered) * 100 - floor((qtyentered) * 100) < 0.5 THEN floor((qtyentered) * 100) WHEN CAST(floor((qtyentered) * 100) AS HUGEINT) % 2 = 0 THEN floor((qtyentered) * 100) ELSE floor((qtyentered) * 100) + 1 END) AS HUGEINT)) // 100)) || CASE WHEN rtrim(lpad(CAST(abs(CAST((CASE WHEN (qtyentered) * 100 - floor((qtyentered) * 100) > 0.5 THEN floor((qtyentered) * 100) + 1 WHEN (qtyentered) * 100 - floor((qtyentered) * 100) < 0.5 THEN floor((qtyentered) * 100) WHEN CAST(floor((qtyentered) * 100) AS HUGEINT) % 2 = 0 THEN floor((qtyentered) * 100) ELSE floor((qtyentered) * 100) + 1 END) AS HUGEINT)) % 100 AS VARCHAR), 2, '0'), '0') = '' THEN '' ELSE '.' || rtrim(lpad(CAST(abs(CAST((CASE WHEN (qtyentered) * 100 - floor((qtyentered) * 100) > 0.5 THEN floor((qtyentered) * 100) + 1 WHEN (qtyentered) * 100 - floor((qtyentered) * 100) < 0.5 THEN floor((qtyentered) * 100) WHEN CAST(floor((qtyentered) * 100) AS HUGEINT) % 2 = 0 THEN floor((qtyentered) * 100) ELSE floor((qtyentered) * 100) + 1 END) AS HUGEINT)) % 100 AS VARCHAR), 2, '0'), '0') END END AS qtyentered_text,
       CASE WHEN (qtyenteredtu) IS NULL THEN NULL ELSE (CASE WHEN CAST((CASE WHEN (qtyenteredtu) * 100 - floor((qtyenteredtu) * 100) > 0.5 THEN floor((qtyenteredtu) * 100) + 1 WHEN (qtyenteredtu) * 100 - floor((qtyenteredtu) * 100) < 0.5 THEN floor((qtyenteredtu) * 100) WHEN CAST(floor((qtyenteredtu) * 100) AS HUGEINT) % 2 = 0 THEN floor((qtyenteredtu) * 100) ELSE floor((qtyenteredtu) * 100) + 1 END) AS HUGEINT) < 0 THEN '-' ELSE '' END) || format('{:,}', (abs(CAST((CASE WHEN (qtyenteredtu) * 100 - floor((qtyenteredtu) * 100) > 0.5 THEN floor((qtyenteredtu) * 100) + 1 WHEN (qtyenteredtu) * 100 - floor((qtyenteredtu) * 100) < 0.5 THEN floor((qtyenteredtu) * 100) WHEN CAST(floor((qtyenteredtu) * 100) AS HUGEINT) % 2 = 0 THEN floor((qtyenteredtu) * 100) ELSE floor((qtyenteredtu) * 100) + 1 END) AS HUGEINT)) // 100)) || CASE WHEN rtrim(lpad(CAST(abs(CAST((CASE WHEN (qtyenteredtu) * 100 - floor((qtyenteredtu) * 100) > 0.5 THEN floor((qtyenteredtu) * 100) + 1 WHEN (qtyenteredtu) * 100 - floor((qtyenteredtu) * 100) < 0.5 THEN floor((qtyenteredtu) * 100) WHEN CAST(floor((qtyenteredtu) * 100) AS HUGEINT) % 2 = 0 THEN floor((qtyenteredtu) * 100) ELSE floor((qtyenteredtu) * 100) + 1 END) AS HUGEINT)) % 100 AS VARCHAR), 2, '0'), '0') = '' THEN '' ELSE '.' || rtrim(lpad(CAST(abs(CAST((CASE WHEN (qtyenteredtu) * 100 - floor((qtyenteredtu) * 100) > 0.5 THEN floor((qtyenteredtu) * 100) + 1 WHEN (qtyenteredtu) * 100 - floor((qtyenteredtu) * 100) < 0.5 THEN floor((qtyenteredtu) * 100) WHEN CAST(floor((qtyenteredtu) * 100) AS HUGEINT) % 2 = 0 THEN floor((qtyenteredtu) * 100) ELSE floor((qtyenteredtu) * 100) + 1 END) AS HUGEINT)) % 100 AS VARCHAR), 2, '0'), '0') END END AS qtyenteredtu_text
FROM g
