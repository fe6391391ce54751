WITH cleaned AS (
    SELECT batch_no, seq, idagency, id, credit_limit, modified_at,
           replace(COLUMNS('^(ndclientdms|name|email|phone|birth_date|updated_by)$'), chr(0), '')
    FROM dms_customers
)
SELECT idagency, first_value(ndclientdms) OVER versions AS ndclientdms, id, name, email, phone,
       birth_date, credit_limit, updated_by, modified_at
FROM cleaned c
WHERE idagency IS NOT NULL AND length(c.ndclientdms) <= 255
WINDOW versions AS (PARTITION BY idagency, strip_accents(lower(c.ndclientdms)) ORDER BY batch_no, seq)
QUALIFY lead(seq) OVER versions IS NULL
