-- Invoice members labelled by document number and accounting date.
SELECT c_invoice_id, documentno || ' (' || strftime(dateacct, '%d.%m.%Y') || ')' AS label, documentno AS sort_key
FROM c_invoice
