WITH runs AS (
    SELECT *, (epoch_us(created_at)
               - epoch_us(lag(created_at) OVER (PARTITION BY config_id ORDER BY created_at)))
              // 1000000 AS gap
    FROM client_events
), tasks AS (
    SELECT id AS task_id, coalesce(schedule_seconds, 3600) AS schedule_seconds
    FROM agency_task WHERE is_active
)
SELECT task_id, schedule_seconds, count(id) AS runs,
       count(*) FILTER (gap < schedule_seconds / 2) AS early_gaps,
       count(*) FILTER (gap > 2 * schedule_seconds::BIGINT) AS late_gaps,
       max(gap) AS longest_gap_seconds,
       max(created_at) FILTER (event_type = 'ok') AS last_success,
       coalesce(last_success + 2 * to_seconds(schedule_seconds) < TIMESTAMP '2025-03-10', true)
           AS is_stale
FROM tasks LEFT JOIN runs ON config_id = task_id::VARCHAR
GROUP BY task_id, schedule_seconds
