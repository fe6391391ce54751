SELECT token, count(*) AS executions_total,
       count(*) FILTER (event_type = 'error') AS exec_errors_total,
       count(*) FILTER (event_type = 'error' AND is_acknowledged = 0) AS exec_errors_pending,
       count(*) FILTER (event_type = 'error' AND created_at >= TIMESTAMP '2025-03-09 23:00:00')
           AS exec_errors_1h,
       max(created_at) AS last_execution
FROM client_events GROUP BY token
