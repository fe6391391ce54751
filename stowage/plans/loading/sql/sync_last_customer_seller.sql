SELECT idagency, replace(ndclientdms, chr(0), '') AS ndclientdms, replace(seller, chr(0), '') AS seller,
       replace(invoice_no, chr(0), '') AS invoice_no, issued_at
FROM dms_invoices
QUALIFY row_number() OVER (PARTITION BY idagency, replace(ndclientdms, chr(0), '')
                           ORDER BY batch_no DESC, issued_at DESC NULLS LAST, seq DESC) = 1
