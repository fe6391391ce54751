WITH errors AS (
    SELECT *, [line FOR line IN regexp_split_to_array(detail, '[\n-\r\x1c-\x1e\x85\x{2028}\x{2029}]')
               IF regexp_matches(line, '[^\t-\r\x85\pZ]')][-1] AS closing
    FROM client_events WHERE event_type = 'error'
)
SELECT regexp_replace(
           regexp_replace(coalesce(closing, ''), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'),
           '[0-9]+', '#', 'g') AS signature,
       count(*) AS errors, count(*) FILTER (is_acknowledged = 0) AS pending,
       count(DISTINCT config_id) AS tasks, count(DISTINCT token) AS loaders,
       min(created_at) AS first_seen, max(created_at) AS last_seen,
       last(id ORDER BY created_at, id) AS latest_id
FROM errors GROUP BY signature
