WITH counted AS (
    SELECT c.id AS company_id, e.event_type, e.is_acknowledged, e.rows_loaded, e.created_at,
           CASE e.token WHEN agency_token THEN 'agency' WHEN company_token THEN 'company'
                        WHEN group_token THEN 'group' END AS scope
    FROM client_events e
    JOIN agency_task t ON t.id::VARCHAR = e.config_id
    JOIN agency a ON a.id = t.agency_id
    JOIN company c ON c.id = a.company_id
    JOIN client_group g ON g.id = c.group_id
    WHERE e.token <> '' AND scope IS NOT NULL
)
SELECT c.id AS company_id, g.name AS group_name, c.name AS company_name,
       count(*) FILTER (scope = 'agency') AS agency_runs,
       count(*) FILTER (scope = 'company') AS company_runs,
       count(*) FILTER (scope = 'group') AS group_runs,
       count(*) FILTER (event_type = 'error') AS exec_errors_total,
       count(*) FILTER (event_type = 'error' AND is_acknowledged = 0) AS exec_errors_pending,
       coalesce(sum(rows_loaded) FILTER (event_type = 'ok'), 0)::BIGINT AS rows_loaded,
       max(created_at) AS last_execution
FROM company c
JOIN client_group g ON g.id = c.group_id
LEFT JOIN counted ON counted.company_id = c.id
GROUP BY c.id, g.name, c.name
