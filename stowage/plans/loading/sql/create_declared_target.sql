SELECT idagency, invoice_no, round(amount, 2)::DECIMAL(18, 2) AS amount, paid,
       NULL::VARCHAR AS currency, seller
FROM dms_invoices
WHERE invoice_no IS NULL OR length(invoice_no) <= 40
QUALIFY row_number() OVER (PARTITION BY idagency, invoice_no ORDER BY batch_no DESC, seq DESC) = 1
