SELECT idagency, replace(ndclientdms, chr(0), '') AS ndclientdms, replace(vin, chr(0), '') AS vin,
       min(batch_no) AS first_batch
FROM dms_services GROUP BY 1, 2, 3
