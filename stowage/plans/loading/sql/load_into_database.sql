SELECT idagency, invoice_no, order_no, try_cast(round(amount, 4) AS DECIMAL(18, 4)) AS amount, paid,
       issued_at
FROM (SELECT * REPLACE (rtrim(replace(invoice_no, chr(0), ''), ' ') AS invoice_no) FROM dms_invoices)
WHERE idagency IS NOT NULL AND length(invoice_no) <= 255
QUALIFY row_number() OVER (PARTITION BY idagency, invoice_no ORDER BY batch_no DESC, seq DESC) = 1
