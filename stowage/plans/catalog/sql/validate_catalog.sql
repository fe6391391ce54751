WITH sources AS (
    SELECT *, coalesce(nullif(lower(source_type), ''), 'sqlserver') AS kind FROM company
)
SELECT 'group' AS entity, id AS entity_id, 'no_warehouse_host' AS problem
FROM client_group WHERE coalesce(warehouse_host, '') = ''
UNION ALL
SELECT 'company', id, 'missing_parent' FROM company WHERE group_id NOT IN (SELECT id FROM client_group)
UNION ALL
SELECT 'company', id, 'unsupported_source' FROM sources
WHERE kind NOT IN ('sqlserver', 'mysql', 'postgresql')
UNION ALL
SELECT 'company', id, 'no_source_host' FROM sources
WHERE coalesce(source_host, '') = ''
  AND NOT (kind = 'sqlserver' AND regexp_matches(coalesce(source_dsn, ''), '[^\t-\r\x85\pZ]'))
UNION ALL
SELECT 'agency', id, 'missing_parent' FROM agency WHERE company_id NOT IN (SELECT id FROM company)
UNION ALL
SELECT 'task', id, 'missing_parent' FROM agency_task WHERE agency_id NOT IN (SELECT id FROM agency)
UNION ALL
SELECT 'task', id, 'missing_object' FROM agency_task
WHERE object_catalog_id NOT IN (SELECT id FROM object_catalog)
UNION ALL
SELECT 'task', t.id, 'no_loader'
FROM agency_task t
JOIN agency a ON a.id = t.agency_id
JOIN company c ON c.id = a.company_id
JOIN client_group g ON g.id = c.group_id
WHERE coalesce(g.group_token, '') = '' AND coalesce(a.agency_token, '') = ''
  AND (coalesce(c.company_token, '') = '' OR t.run_on_company_token IS NOT TRUE)
