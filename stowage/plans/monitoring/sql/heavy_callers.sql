SELECT caller_kind, caller, count(*) AS estimated_requests,
       (SELECT count(*) FROM activity_log) AS total_requests
FROM (SELECT 'token' AS caller_kind, token AS caller FROM activity_log
      UNION ALL SELECT 'client_ip', client_ip FROM activity_log)
WHERE caller <> ''
GROUP BY caller_kind, caller
HAVING 100 * count(*) >= (SELECT count(*) FROM activity_log)
