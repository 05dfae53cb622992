SELECT i.incident_id, i.warned_at AS old_warned_at, w.warned_at
FROM incidents i
JOIN (SELECT incident_id, max(logged_at) AS warned_at FROM action_log WHERE action = 'warn' GROUP BY 1) w ON w.incident_id = i.incident_id
WHERE i.warned_at IS NULL OR i.warned_at < w.warned_at
