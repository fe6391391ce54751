WITH pages AS (
    (SELECT 'history' AS page, * FROM client_events ORDER BY created_at DESC, id DESC LIMIT 60)
    UNION ALL
    (SELECT 'errors', * FROM client_events WHERE event_type = 'error'
     ORDER BY created_at DESC, id DESC LIMIT 200)
    UNION ALL
    (SELECT 'unacknowledged', * FROM client_events WHERE is_acknowledged = 0
     ORDER BY created_at DESC, id DESC LIMIT 2000)
)
SELECT page,
       row_number() OVER (PARTITION BY page ORDER BY created_at DESC, id DESC)::INT AS list_position,
       count(*) OVER (PARTITION BY page)::INT AS page_total,
       id, created_at, group_name, company_name, config_id, task_name, event_type, detail,
       rows_loaded, is_acknowledged <> 0 AS acknowledged
FROM pages
