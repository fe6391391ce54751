SELECT t.id AS task_id, a.id AS agency_id,
       row_number() OVER (PARTITION BY a.id ORDER BY t.id)::INT AS list_position,
       coalesce(t.run_on_company_token, false) AS run_on_company_token,
       g.name || ' | ' || c.name || ' | ' || a.name AS task_name,
       o.destination_table AS load_table,
       regexp_extract_all(coalesce(o.upsert_keys, ''),
                          '[^,\t-\r\x85\pZ](?:[^,]*[^,\t-\r\x85\pZ])?') AS upsert_keys,
       nullif(o.create_table_sql, '') AS create_table_sql,
       nullif(o.constraint_name, '') AS constraint_name,
       nullif(o.create_constraint_sql, '') AS create_constraint_sql,
       t.extract_sql, coalesce(t.schedule_seconds, 3600) AS schedule_seconds,
       replace(strftime(t.last_run_at, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS last_run_at,
       coalesce(replace(strftime(t.updated_at, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', ''), '')
           AS updated_at
FROM agency_task t
JOIN agency a ON a.id = t.agency_id
JOIN company c ON c.id = a.company_id
JOIN client_group g ON g.id = c.group_id
JOIN object_catalog o ON o.id = t.object_catalog_id
WHERE t.is_active AND a.is_enabled AND c.is_enabled AND g.is_enabled AND o.is_enabled
  AND a.agency_token <> ''
