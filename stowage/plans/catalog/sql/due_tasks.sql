WITH entries AS (
    SELECT fetched_at, snapshot_id, generate_subscripts(configs, 1) AS place, unnest(configs) AS entry
    FROM config_snapshots WHERE fetched_at <= TIMESTAMP '2025-03-10'
), cached AS (
    SELECT entry.id AS config_id, coalesce(entry.schedule_seconds, 3600) AS cached_seconds
    FROM entries
    QUALIFY row_number() OVER (
        PARTITION BY entry.id ORDER BY fetched_at DESC, snapshot_id DESC, place DESC) = 1
), tasks AS (
    SELECT t.id AS task_id, coalesce(t.schedule_seconds, 3600) AS schedule_seconds,
           (SELECT max(created_at) FROM client_events e
            WHERE e.config_id = t.id::VARCHAR AND created_at <= TIMESTAMP '2025-03-10') AS last_attempt
    FROM agency_task t
    JOIN agency a ON a.id = t.agency_id
    JOIN company c ON c.id = a.company_id
    JOIN client_group g ON g.id = c.group_id
    JOIN object_catalog o ON o.id = t.object_catalog_id
    WHERE t.is_active AND a.is_enabled AND c.is_enabled AND g.is_enabled AND o.is_enabled
)
SELECT tasks.*,
       CASE WHEN last_attempt IS NULL THEN 'never_run'
            WHEN cached_seconds <> schedule_seconds THEN 'schedule_changed'
            WHEN last_attempt + to_seconds(schedule_seconds) <= TIMESTAMP '2025-03-10' THEN 'elapsed'
       END AS reason
FROM tasks LEFT JOIN cached ON config_id = task_id::VARCHAR
WHERE reason IS NOT NULL
