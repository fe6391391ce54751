WITH named AS (
    SELECT DISTINCT try_cast(regexp_extract(endpoint, '^/monitor/events/([0-9]+)/ack$', 1) AS BIGINT)
               AS event_id
    FROM api_requests WHERE method = 'PUT' AND event_id IS NOT NULL
)
SELECT coalesce(e.id, event_id) AS id, event_type,
       if(e.id = event_id, 1, e.is_acknowledged) AS is_acknowledged,
       CASE WHEN e.id IS NULL THEN 'not_found'
            WHEN event_id IS NULL THEN 'untouched'
            WHEN e.is_acknowledged = 0 THEN 'acknowledged'
            ELSE 'already' END AS outcome
FROM client_events e FULL JOIN named ON e.id = event_id
