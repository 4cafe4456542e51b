-- Valid, de-duplicated postings in the fixed posting schema.
SELECT DISTINCT fact_acct_id, ad_client_id, ad_org_id, c_acctschema_id, account_id, ad_table_id, record_id, line_id,
       subline_id, c_period_id, dateacct, datetrx, postingtype, c_currency_id, amtsourcedr, amtsourcecr, amtacctdr,
       amtacctcr, currencyrate, qty, c_uom_id, m_product_id, c_bpartner_id, c_activity_id, c_tax_id, c_project_id,
       c_salesregion_id, user1_id, description, docstatus, accountingfactsstatus, isactive, created, createdby,
       updated, updatedby
FROM fact_acct
WHERE fact_acct_id IS NOT NULL AND account_id IS NOT NULL AND ad_table_id IS NOT NULL AND record_id IS NOT NULL
  AND dateacct IS NOT NULL AND (accountingfactsstatus IS NULL OR accountingfactsstatus IN ('S', 'P', 'U'))
