WITH extracted AS (
    SELECT 'customers' AS load_table, batch_no, idagency, replace(ndclientdms, chr(0), '') AS code
    FROM dms_customers
    UNION ALL SELECT 'services', batch_no, idagency, order_no::VARCHAR FROM dms_services
    UNION ALL SELECT 'invoices', batch_no, idagency, replace(invoice_no, chr(0), '') FROM dms_invoices
)
SELECT load_table, batch_no, idagency, count(*) AS rows_extracted,
       count(*) - count(DISTINCT [code]) AS rows_duplicate, count(DISTINCT [code]) AS rows_loaded,
       count(*) - count(code) AS rows_null_key
FROM extracted GROUP BY ALL
