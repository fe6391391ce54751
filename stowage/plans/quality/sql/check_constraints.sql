WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY batch_no, idagency, invoice_no) AS copies FROM dms_invoices
), verdicts AS (
    SELECT seq, unnest([
               CASE WHEN idagency IS NULL OR invoice_no IS NULL THEN 'key_not_null'
                    WHEN copies > 1 THEN 'key_unique' END,
               CASE WHEN length(invoice_no) > 40 THEN 'invoice_no_length' END,
               CASE WHEN amount < 0 THEN 'amount_not_negative' END,
               CASE WHEN due_date < issued_at::DATE THEN 'due_after_issue' END]) AS constraint_name,
           batch_no, idagency, invoice_no
    FROM counted
)
SELECT * FROM verdicts WHERE constraint_name IS NOT NULL
