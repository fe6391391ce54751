SELECT g.id AS group_id, replace(vin, chr(0), '') AS vin, c.id AS company_id, t.id AS task_id,
       idagency, replace(ndclientdms, chr(0), '') AS ndclientdms, coalesce(km, kms) AS kms, modified_at
FROM agency_task t
JOIN agency a ON a.id = t.agency_id
JOIN company c ON c.id = a.company_id
JOIN client_group g ON g.id = c.group_id
JOIN object_catalog o ON o.id = t.object_catalog_id
JOIN dms_services ON idagency = a.id
WHERE t.is_active AND a.is_enabled AND c.is_enabled AND g.is_enabled AND o.is_enabled
  AND lower(destination_table) SIMILAR TO '[\t-\r\x85\pZ]*customer_vehicle[\t-\r\x85\pZ]*'
QUALIFY row_number() OVER (PARTITION BY g.id, replace(vin, chr(0), '')
                           ORDER BY c.id DESC, t.id DESC, batch_no DESC, seq DESC) = 1
