-- First warning and the first close not earlier than it, per ticket.
WITH d AS (SELECT DISTINCT * FROM action_log),
w AS (SELECT incident_id, min(logged_at) AS first_warned_at FROM d WHERE action = 'warn' GROUP BY 1),
c AS (
    SELECT w.incident_id, w.first_warned_at, min(d.logged_at) AS closed_at
    FROM w JOIN d ON d.incident_id = w.incident_id
    WHERE d.action IN ('auto_close', 'soft_close') AND d.logged_at >= w.first_warned_at
    GROUP BY 1, 2
)
SELECT incident_id, first_warned_at, closed_at,
       (epoch_us(closed_at) - epoch_us(first_warned_at)) / 3600000000.0 AS hours
FROM c
