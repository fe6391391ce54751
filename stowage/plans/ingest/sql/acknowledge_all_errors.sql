SELECT id, created_at, event_type,
       if(event_type = 'error' AND e.is_acknowledged = 0, 1, e.is_acknowledged) AS is_acknowledged,
       event_type = 'error' AND e.is_acknowledged = 0 AS was_changed
FROM client_events e
