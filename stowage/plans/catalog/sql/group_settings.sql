WITH runnable AS (
    SELECT c.group_id, c.verbose_logging, c.refresh_seconds
    FROM agency_task t
    JOIN agency a ON a.id = t.agency_id
    JOIN company c ON c.id = a.company_id
    JOIN object_catalog o ON o.id = t.object_catalog_id
    WHERE t.is_active AND a.is_enabled AND c.is_enabled AND o.is_enabled
)
SELECT g.id AS group_id, g.name AS group_name, count(r.group_id) AS runnable_tasks,
       coalesce(bool_or(r.verbose_logging), false) AS log_verbose,
       coalesce(min(nullif(r.refresh_seconds, 0)), 60) AS refresh_seconds
FROM client_group g
LEFT JOIN runnable r ON r.group_id = g.id AND g.is_enabled
GROUP BY g.id, g.name
