-- Actions of the pass that the latest run's ledger rows do not record.
SELECT a.* FROM ({triage_actions}) a
WHERE NOT EXISTS (
    SELECT 1 FROM action_log l
    WHERE l.run_id = (SELECT max(run_id) FROM action_log) AND l.seq = a.seq AND l.action = a.action
)
