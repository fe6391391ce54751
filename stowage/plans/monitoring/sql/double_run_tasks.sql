WITH successes AS (
    SELECT t.id AS task_id, coalesce(schedule_seconds, 3600) AS seconds, e.*
    FROM client_events e JOIN agency_task t ON t.id::VARCHAR = e.config_id
    WHERE event_type = 'ok'
), judged AS (
    SELECT *, EXISTS (
        SELECT 1 FROM successes earlier
        WHERE earlier.task_id = s.task_id AND earlier.token <> s.token
          AND (earlier.created_at, earlier.id) < (s.created_at, s.id)
          AND earlier.created_at + to_seconds(s.seconds) > s.created_at) AS is_redundant
    FROM successes s
)
SELECT task_id, count(*) AS successes, count(DISTINCT token) AS loaders,
       count(*) FILTER (is_redundant) AS redundant_runs,
       (sum(rows_loaded) FILTER (is_redundant))::BIGINT AS redundant_rows,
       max(created_at) FILTER (is_redundant) AS last_redundant_at
FROM judged GROUP BY task_id HAVING redundant_runs > 0
