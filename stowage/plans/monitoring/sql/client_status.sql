SELECT c.id AS company_id, g.name AS group_name, c.name AS company_name,
       left(coalesce(company_token, ''), 8) || '...' AS token_preview,
       c.is_enabled IS TRUE AS company_enabled, g.is_enabled IS TRUE AS group_enabled,
       requests.*, runs.*
FROM company c JOIN client_group g ON g.id = c.group_id,
LATERAL (
    SELECT max(created_at) AS last_seen, count(*) AS requests_total,
           count(*) FILTER (status_code >= 400) AS http_errors_total,
           count(*) FILTER (status_code >= 400 AND created_at >= TIMESTAMP '2025-03-09 23:00:00')
               AS http_errors_1h
    FROM activity_log WHERE token = company_token
) requests,
LATERAL (
    SELECT count(*) AS executions_total,
           count(*) FILTER (event_type = 'error') AS exec_errors_total,
           count(*) FILTER (event_type = 'error' AND is_acknowledged = 0) AS exec_errors_pending,
           count(*) FILTER (event_type = 'error' AND created_at >= TIMESTAMP '2025-03-09 23:00:00')
               AS exec_errors_1h,
           max(created_at) AS last_execution
    FROM client_events WHERE token = company_token
) runs
ORDER BY group_name, company_name, company_id
