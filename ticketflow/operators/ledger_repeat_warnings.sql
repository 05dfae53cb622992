-- Tickets warned in three or more runs, never closed, active when known.
WITH d AS (SELECT DISTINCT * FROM action_log),
per AS (
    SELECT incident_id, count(DISTINCT CASE WHEN action = 'warn' THEN run_id END) AS warnings,
           bool_or(action IN ('auto_close', 'soft_close')) AS closed
    FROM d GROUP BY incident_id
)
SELECT p.incident_id, p.warnings, i.ticket_number
FROM per p LEFT JOIN incidents i ON i.incident_id = p.incident_id
WHERE p.warnings >= 3 AND NOT p.closed
  AND (i.incident_id IS NULL OR i.state_code = 'Active')
