WITH signs AS (
    SELECT token, created_at FROM activity_log UNION SELECT token, created_at FROM client_events
), silences AS (
    SELECT token, created_at AS silent_from,
           lead(created_at) OVER (PARTITION BY token ORDER BY created_at) AS silent_until
    FROM signs
    WHERE created_at <= TIMESTAMP '2025-03-10' AND token <> '' AND token IN (
        SELECT group_token FROM client_group
        UNION SELECT company_token FROM company
        UNION SELECT agency_token FROM agency)
)
SELECT *, (epoch_us(coalesce(silent_until, TIMESTAMP '2025-03-10')) - epoch_us(silent_from))
          // 1000000 AS silent_seconds
FROM silences
WHERE coalesce(silent_until, TIMESTAMP '2025-03-10') > silent_from + INTERVAL 6 HOUR
