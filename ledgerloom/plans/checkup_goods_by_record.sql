-- Goods lines of every check-up record in print order.
SELECT c_order_mfgwarehouse_report_id, CAST(row_number() OVER (PARTITION BY c_order_mfgwarehouse_report_id ORDER BY line NULLS LAST, productname NULLS LAST, attributes NULLS LAST, uomsymbol NULLS LAST, pricelist NULLS LAST, priceactual NULLS LAST, container NULLS LAST, capacity NULLS LAST, productvalue NULLS LAST, ean NULLS LAST, qtyentered NULLS LAST, qtyenteredtu NULLS LAST) AS INTEGER) AS position,
       line, productvalue, productname, ean, attributes, container, uomsymbol, pricelist, priceactual, capacity, qtyentered, qtyenteredtu
FROM checkup_line WHERE linetype = 'G'
