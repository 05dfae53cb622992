-- The ledger with identical copies collapsed.
SELECT DISTINCT run_id, seq, incident_id, phase, action, selection_type, logged_at, received_at FROM action_log
