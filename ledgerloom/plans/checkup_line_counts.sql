-- Goods lines and distinct packaging lines per record.
WITH r AS (SELECT DISTINCT c_order_mfgwarehouse_report_id FROM checkup_line),
g AS (SELECT c_order_mfgwarehouse_report_id, count(*) AS n FROM checkup_line WHERE linetype = 'G' GROUP BY c_order_mfgwarehouse_report_id),
p AS (SELECT c_order_mfgwarehouse_report_id, count(*) AS n FROM (SELECT DISTINCT c_order_mfgwarehouse_report_id, line, productvalue, productname, ean, pricelist, priceactual, qtyenteredtu, qtyordered, uomsymbol FROM checkup_line WHERE linetype = 'P') GROUP BY c_order_mfgwarehouse_report_id)
SELECT r.c_order_mfgwarehouse_report_id, coalesce(g.n, 0) AS goods_lines, coalesce(p.n, 0) AS packaging_lines
FROM r LEFT JOIN g ON g.c_order_mfgwarehouse_report_id = r.c_order_mfgwarehouse_report_id LEFT JOIN p ON p.c_order_mfgwarehouse_report_id = r.c_order_mfgwarehouse_report_id
