WITH children AS (
    SELECT 'service_customer' AS reference_name, 'customer' AS parent, seq, batch_no, idagency,
           replace(ndclientdms, chr(0), '') AS code
    FROM dms_services
    UNION ALL
    SELECT 'invoice_customer', 'customer', seq, batch_no, idagency, replace(ndclientdms, chr(0), '')
    FROM dms_invoices
    UNION ALL
    SELECT 'invoice_order', 'order', seq, batch_no, idagency, order_no::VARCHAR FROM dms_invoices
), parents AS (
    SELECT 'customer' AS parent, idagency, replace(ndclientdms, chr(0), '') AS code,
           min(batch_no) AS parent_batch
    FROM dms_customers GROUP BY ALL
    UNION ALL
    SELECT 'order', idagency, order_no::VARCHAR, min(batch_no) FROM dms_services GROUP BY ALL
)
SELECT reference_name, seq, batch_no, idagency,
       if(parent_batch IS NULL, 'missing', 'arrives_later') AS problem, parent_batch
FROM children LEFT JOIN parents USING (parent, idagency, code)
WHERE idagency IS NOT NULL AND code IS NOT NULL AND (parent_batch IS NULL OR parent_batch > batch_no)
