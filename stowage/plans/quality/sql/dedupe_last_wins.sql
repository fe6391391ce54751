SELECT batch_no, idagency, invoice_no, seq, order_no, seller, amount, paid, modified_at
FROM (SELECT * REPLACE (replace(invoice_no, chr(0), '') AS invoice_no) FROM dms_invoices)
QUALIFY row_number() OVER (PARTITION BY batch_no, idagency, invoice_no ORDER BY seq DESC) = 1
