SELECT t.id AS task_id, seq, NOT contains(extract_sql, '{last_run}') AS is_full, idagency, order_no,
       vin, modified_at
FROM agency_task t
JOIN object_catalog o ON o.id = t.object_catalog_id
JOIN dms_services ON idagency = t.agency_id
WHERE lower(destination_table) SIMILAR TO '[\t-\r\x85\pZ]*services[\t-\r\x85\pZ]*'
  AND (is_full
       OR modified_at >= coalesce(date_trunc('millisecond', last_run_at), TIMESTAMP '1900-01-01'))
