WITH runs AS (
    SELECT *, count(*) FILTER (event_type = 'ok') OVER (
                  PARTITION BY config_id ORDER BY created_at, id
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier_successes
    FROM client_events WHERE config_id <> '' AND event_type IN ('ok', 'error')
)
SELECT first(id ORDER BY created_at, id) AS first_event_id, config_id,
       min(created_at) AS started_at,
       max(created_at) FILTER (event_type = 'error') AS last_error_at,
       count(*) FILTER (event_type = 'error') AS failures,
       count(*) FILTER (event_type = 'error' AND is_acknowledged = 0) AS pending,
       max(created_at) FILTER (event_type = 'ok') AS recovered_at,
       (epoch_us(recovered_at) - epoch_us(started_at)) // 1000000 AS recovery_seconds
FROM runs GROUP BY config_id, earlier_successes HAVING failures > 0
