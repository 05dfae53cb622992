WITH settings AS (
    SELECT incident_id, logged_at, run_id, CASE action WHEN 'activate' THEN 'Awaiting' ELSE 'Closed' END AS state_internal
    FROM action_log WHERE action IN ('auto_close', 'soft_close', 'activate')
    QUALIFY row_number() OVER (PARTITION BY incident_id, logged_at ORDER BY run_id DESC, phase DESC, seq DESC) = 1
),
starts AS (
    SELECT * FROM settings
    QUALIFY state_internal IS DISTINCT FROM lag(state_internal) OVER (PARTITION BY incident_id ORDER BY logged_at)
)
SELECT incident_id, state_internal, logged_at AS valid_from,
       lead(logged_at) OVER (PARTITION BY incident_id ORDER BY logged_at) AS valid_to, run_id
FROM starts
