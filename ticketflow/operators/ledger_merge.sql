-- The ledger with copies collapsed plus the pass's actions as run run-20240229T120000Z, logged and
-- received at 2024-02-29 12:00 UTC (rows of that run with the same seq and action are replaced).
WITH new AS (
    SELECT 'run-20240229T120000Z' AS run_id, seq, incident_id, phase, action, selection_type,
           TIMESTAMPTZ '2024-02-29 12:00:00+00' AS logged_at, TIMESTAMPTZ '2024-02-29 12:00:00+00' AS received_at
    FROM ({triage_actions})
)
SELECT * FROM (SELECT DISTINCT * FROM action_log) l
WHERE NOT EXISTS (SELECT 1 FROM new n WHERE n.run_id = l.run_id AND n.seq = l.seq AND n.action = l.action)
UNION ALL
SELECT * FROM new
