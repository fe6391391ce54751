SELECT token, date_trunc('hour', created_at) AS cycle_start,
       count(*) FILTER (event_type = 'ok') AS succeeded,
       count(*) FILTER (event_type = 'error') AS failed,
       coalesce(sum(rows_loaded) FILTER (event_type = 'ok'), 0)::BIGINT AS rows_loaded,
       count(DISTINCT config_id) AS tasks
FROM client_events WHERE event_type IN ('ok', 'error') GROUP BY ALL
