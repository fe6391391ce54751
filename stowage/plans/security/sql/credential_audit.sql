WITH tenants AS (
    SELECT 'group' AS scope, id, nullif(group_token, '') AS token,
           [warehouse_host, warehouse_database, warehouse_username, warehouse_password] AS cells
    FROM client_group
    UNION ALL
    SELECT 'company', id, nullif(company_token, ''),
           [source_dsn, source_host, source_database, source_username, source_password]
    FROM company
    UNION ALL
    SELECT 'agency', id, nullif(agency_token, ''), [] FROM agency
)
SELECT scope, id AS tenant_id,
       len([cell FOR cell IN cells IF cell <> '' AND NOT starts_with(cell, 'ENC:')])::INT
           AS plain_credentials,
       coalesce(length(token) < 32, false) AS weak_token,
       (SELECT count(*) > 1 FROM tenants other WHERE other.token = t.token) AS shared_token,
       (SELECT count(*) FROM client_events e WHERE e.token = t.token AND contains(e.detail, e.token))
           AS leaking_events
FROM tenants t
