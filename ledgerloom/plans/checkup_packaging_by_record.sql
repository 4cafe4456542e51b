-- Distinct packaging lines of every record in print order.
WITH p AS (SELECT DISTINCT c_order_mfgwarehouse_report_id, line, productvalue, productname, ean, pricelist, priceactual, qtyenteredtu, qtyordered, uomsymbol FROM checkup_line WHERE linetype = 'P')
SELECT c_order_mfgwarehouse_report_id, CAST(row_number() OVER (PARTITION BY c_order_mfgwarehouse_report_id ORDER BY line NULLS LAST, productname NULLS LAST, uomsymbol NULLS LAST, pricelist NULLS LAST, priceactual NULLS LAST, productvalue NULLS LAST, ean NULLS LAST, qtyordered NULLS LAST, qtyenteredtu NULLS LAST) AS INTEGER) AS position,
       line, productvalue, productname, ean, uomsymbol, pricelist, priceactual, qtyordered, qtyenteredtu
FROM p
