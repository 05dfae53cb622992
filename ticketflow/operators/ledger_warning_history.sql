-- Warnings per ticket across passes.
SELECT incident_id, count(DISTINCT run_id) AS warnings, min(logged_at) AS first_warned_at, max(logged_at) AS last_warned_at
FROM (SELECT DISTINCT * FROM action_log) WHERE action = 'warn' GROUP BY incident_id
