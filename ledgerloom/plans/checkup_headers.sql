-- One header per check-up record from its lowest order.
WITH o AS (
    SELECT c_order_mfgwarehouse_report_id, min(c_order_id) AS oid, max(reportdocumenttype) AS t FROM checkup_line GROUP BY c_order_mfgwarehouse_report_id
),
h AS (
    SELECT o.c_order_mfgwarehouse_report_id, o.t, o.oid, min(l.documentno) AS documentno, min(l.poreference) AS poreference,
           min(l.ad_org_id) AS ad_org_id, min(l.c_bpartner_id) AS c_bpartner_id, min(l.datepromised) AS datepromised,
           min(l.docstatus) AS docstatus
    FROM o JOIN checkup_line l ON l.c_order_mfgwarehouse_report_id = o.c_order_mfgwarehouse_report_id AND l.c_order_id = o.oid
    GROUP BY o.c_order_mfgwarehouse_report_id, o.t, o.oid
)
SELECT c_order_mfgwarehouse_report_id, t AS reportdocumenttype, oid AS c_order_id, documentno, poreference, ad_org_id, c_bpartner_id,
       datepromised, docstatus,
       CASE docstatus WHEN 'DR' THEN 'draft' WHEN 'IN' THEN 'invalid' END AS status_stamp
FROM h
