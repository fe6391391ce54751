WITH batches AS (
    SELECT idagency, batch_no, max(modified_at) AS latest FROM dms_invoices GROUP BY ALL
), extracted AS (
    SELECT * REPLACE (replace(invoice_no, chr(0), '') AS invoice_no)
    FROM dms_invoices i
    WHERE modified_at >= (
        SELECT greatest(TIMESTAMP '1900-01-01', max(latest)) FROM batches b
        WHERE b.idagency IS NOT DISTINCT FROM i.idagency AND b.batch_no < i.batch_no)
)
SELECT idagency, invoice_no, order_no, replace(ndclientdms, chr(0), '') AS ndclientdms,
       replace(seller, chr(0), '') AS seller,
       replace(coalesce(client_businness_name, client_business_name, client_busines_name,
                        client_bussines_name), chr(0), '') AS client_bussines_name,
       try_cast(round(amount, 4) AS DECIMAL(18, 4)) AS amount, paid, issued_at, due_date, modified_at
FROM extracted
QUALIFY row_number() OVER (PARTITION BY idagency, invoice_no ORDER BY batch_no DESC, seq DESC) = 1
