-- Enriched accounting facts: one row per distinct posting with typed document
-- keys, placeholder defaults, posted-status key and allocation / invoice-match /
-- bank-line enrichment.
WITH led AS (
    SELECT DISTINCT ON (fact_acct_id) * FROM fact_acct ORDER BY fact_acct_id
),
st AS (
    SELECT value AS status_value, min(ad_ref_list_id) AS status_key
    FROM ad_ref_list
    WHERE ad_reference_id = 131 AND value IN ('CO', 'CL', 'RE', 'VO')
    GROUP BY value
),
dec AS (
    SELECT fact_acct_id, ad_table_id, account_id, amtacctdr, amtacctcr,
           CAST(dateacct AS DATE) AS date_acct, docstatus,
           coalesce(c_bpartner_id, 100) AS c_bpartner_id,
           coalesce(CASE WHEN ad_table_id = 540335 THEN record_id END, 100) AS c_payment_id,
           coalesce(CASE WHEN ad_table_id = 540318 THEN record_id END, 100) AS c_invoice_id,
           CASE WHEN ad_table_id = 540318 THEN line_id END AS c_invoiceline_id,
           CASE WHEN ad_table_id = 540735 THEN line_id END AS c_allocationline_id,
           CASE WHEN ad_table_id = 540472 THEN record_id END AS m_matchinv_id,
           CASE WHEN ad_table_id = 540392 THEN line_id END AS c_bankstatementline_id,
           CASE WHEN ad_table_id = 540392 THEN subline_id END AS c_bankstatementline_ref_id
    FROM led
),
al AS (
    SELECT c_allocationline_id, c_payment_id, c_invoice_id
    FROM c_allocationline
    WHERE c_payment_id IS NOT NULL OR c_invoice_id IS NOT NULL
),
mi AS (
    SELECT m.m_matchinv_id, m.c_invoice_id, m.c_invoiceline_id, i.docstatus, st.status_key
    FROM m_matchinv m
    JOIN c_invoice i ON i.c_invoice_id = m.c_invoice_id
    JOIN st ON st.status_value = i.docstatus
),
refs AS (
    SELECT r.ref_id, arg_min(r.ref_payment, r.line_id) AS ref_payment
    FROM (
        SELECT c_bankstatementline_id AS line_id,
               unnest(refs).c_bankstatementline_ref_id AS ref_id,
               unnest(refs).c_payment_id AS ref_payment
        FROM c_bankstatementline
    ) r
    WHERE r.ref_id IS NOT NULL
    GROUP BY r.ref_id
)
SELECT d.fact_acct_id, d.ad_table_id, d.account_id, d.amtacctdr, d.amtacctcr, d.date_acct,
       CASE WHEN mi.m_matchinv_id IS NOT NULL THEN mi.docstatus ELSE d.docstatus END AS docstatus,
       CASE WHEN mi.m_matchinv_id IS NOT NULL THEN mi.status_key ELSE st.status_key END AS status_key,
       d.c_bpartner_id,
       CASE WHEN al.c_allocationline_id IS NOT NULL THEN al.c_payment_id
            WHEN bl.c_bankstatementline_id IS NOT NULL THEN coalesce(rf.ref_payment, bl.c_payment_id)
            ELSE d.c_payment_id END AS c_payment_id,
       CASE WHEN al.c_allocationline_id IS NOT NULL THEN al.c_invoice_id
            WHEN mi.m_matchinv_id IS NOT NULL THEN mi.c_invoice_id
            ELSE d.c_invoice_id END AS c_invoice_id,
       CASE WHEN mi.m_matchinv_id IS NOT NULL THEN mi.c_invoiceline_id ELSE d.c_invoiceline_id END AS c_invoiceline_id,
       d.c_allocationline_id, d.m_matchinv_id, d.c_bankstatementline_id, d.c_bankstatementline_ref_id
FROM dec d
LEFT JOIN st ON st.status_value = d.docstatus
LEFT JOIN al ON d.ad_table_id = 540735 AND al.c_allocationline_id = d.c_allocationline_id
LEFT JOIN mi ON d.ad_table_id = 540472 AND mi.m_matchinv_id = d.m_matchinv_id
LEFT JOIN c_bankstatementline bl ON d.ad_table_id = 540392 AND bl.c_bankstatementline_id = d.c_bankstatementline_id
LEFT JOIN refs rf ON d.ad_table_id = 540392 AND rf.ref_id = d.c_bankstatementline_ref_id
