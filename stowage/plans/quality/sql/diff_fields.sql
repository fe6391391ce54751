WITH cells AS (
    SELECT idagency, ndclientdms, field_name, batch_no, seq, cell
    FROM dms_customers UNPIVOT INCLUDE NULLS (
        cell FOR field_name IN (name, email, phone, birth_date, updated_by, timestamp_hex))
)
SELECT idagency, ndclientdms, field_name,
       last(cell ORDER BY batch_no, seq) FILTER (batch_no <= 1) AS old_value,
       last(cell ORDER BY batch_no, seq) AS new_value
FROM cells
GROUP BY idagency, ndclientdms, field_name
HAVING min(batch_no) <= 1 AND old_value IS DISTINCT FROM new_value
