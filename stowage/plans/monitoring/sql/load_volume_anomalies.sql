WITH runs AS (
    SELECT * FROM client_events WHERE event_type = 'ok' AND config_id <> ''
), usual AS (
    SELECT config_id, list(rows_loaded ORDER BY rows_loaded)[(count(*) + 1) // 2] AS usual_rows
    FROM runs GROUP BY config_id HAVING count(*) >= 10
), norms AS (
    SELECT config_id, usual_rows,
           list_sort(list(abs(rows_loaded - usual_rows)))[(count(*) + 1) // 2] AS spread
    FROM runs JOIN usual USING (config_id) GROUP BY config_id, usual_rows
)
SELECT id, config_id, created_at, rows_loaded, usual_rows, spread,
       if(rows_loaded > usual_rows, 'high', 'low') AS direction
FROM runs JOIN norms USING (config_id)
WHERE abs(rows_loaded - usual_rows) > 5 * greatest(spread, 1)
