-- Active tickets warned before their current state began.
SELECT incident_id, warned_at, state_since, state_internal FROM incidents
WHERE state_code = 'Active' AND warned_at IS NOT NULL AND state_since IS NOT NULL AND warned_at < state_since
