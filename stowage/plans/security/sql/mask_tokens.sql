SELECT id, created_at, endpoint, status_code,
       CASE WHEN coalesce(token, '') = '' THEN '(empty)'
            WHEN length(token) <= 6 THEN repeat('*', length(token))
            ELSE left(token, 3) || '...' || right(token, 2) END AS token_masked,
       left(coalesce(token, ''), 8) || '...' AS token_preview
FROM activity_log
