WITH marks AS (
    SELECT DISTINCT request_id, x_agency_token, x_token, x_group_token,
           try_cast(regexp_extract(endpoint, '^/configs/([0-9]+)/last_run$', 1) AS BIGINT) AS task_id,
           CASE WHEN x_agency_token <> '' THEN 'agency' WHEN x_token <> '' THEN 'company'
                WHEN x_group_token <> '' THEN 'group' END AS scope
    FROM api_requests WHERE method = 'PUT' AND task_id IS NOT NULL
), tasks AS (
    SELECT t.id, agency_token, company_token, group_token, c.name AS company_name, g.name AS group_name
    FROM agency_task t
    JOIN agency a ON a.id = t.agency_id
    JOIN company c ON c.id = a.company_id
    JOIN client_group g ON g.id = c.group_id
)
SELECT request_id, task_id, scope,
       CASE WHEN scope IS NULL THEN 'no_token' WHEN id IS NULL THEN 'not_found' ELSE 'owned' END
           AS outcome,
       company_name, group_name
FROM marks LEFT JOIN tasks
  ON id = task_id AND CASE scope WHEN 'agency' THEN x_agency_token = agency_token
                                 WHEN 'company' THEN x_token = company_token
                                 WHEN 'group' THEN x_group_token = group_token END
