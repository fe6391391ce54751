SELECT token, max(created_at) AS last_seen, count(*) AS requests_total,
       count(*) FILTER (status_code >= 400) AS http_errors_total,
       count(*) FILTER (status_code >= 400 AND created_at >= TIMESTAMP '2025-03-09 23:00:00')
           AS http_errors_1h
FROM activity_log GROUP BY token
