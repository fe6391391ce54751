WITH known AS (
    SELECT token, lower(regexp_replace(token, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS loose
    FROM (SELECT group_token AS token FROM client_group
          UNION SELECT company_token FROM company
          UNION SELECT agency_token FROM agency)
    WHERE token <> ''
), refused AS (
    SELECT coalesce(client_ip, '') AS client_ip, status_code, coalesce(token, '') AS sent, created_at,
           CASE WHEN coalesce(token, '') = '' THEN 'no_token'
                WHEN token IN (SELECT token FROM known) THEN 'known_token'
                WHEN lower(regexp_replace(token, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'))
                     IN (SELECT loose FROM known) THEN 'mistyped'
                ELSE 'unknown_token' END AS diagnosis
    FROM activity_log WHERE status_code IN (401, 403)
)
SELECT client_ip, status_code, diagnosis, count(*) AS requests, count(DISTINCT sent) AS tokens,
       min(created_at) AS first_seen, max(created_at) AS last_seen
FROM refused GROUP BY ALL
