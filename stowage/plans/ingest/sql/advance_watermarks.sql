WITH valid AS (
    SELECT t.id, count(DISTINCT request_id) AS marks, max(started_at) AS marked_at
    FROM api_requests
    JOIN agency_task t
      ON t.id = try_cast(regexp_extract(endpoint, '^/configs/([0-9]+)/last_run$', 1) AS BIGINT)
    JOIN agency a ON a.id = t.agency_id
    JOIN company c ON c.id = a.company_id
    JOIN client_group g ON g.id = c.group_id
    WHERE method = 'PUT' AND CASE WHEN x_agency_token <> '' THEN x_agency_token = agency_token
                                  WHEN x_token <> '' THEN x_token = company_token
                                  WHEN x_group_token <> '' THEN x_group_token = group_token END
    GROUP BY t.id
)
SELECT id AS task_id, coalesce(marked_at, last_run_at) AS last_run_at, coalesce(marks, 0) AS marks
FROM agency_task LEFT JOIN valid USING (id)
