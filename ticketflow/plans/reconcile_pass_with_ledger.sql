-- Actions of the pass missing from the latest run's ledger rows, and ledger rows the pass lacks.
WITH r AS (SELECT max(run_id) AS run_id FROM action_log),
expected AS (SELECT seq, action, incident_id FROM ({triage_actions})),
recorded AS (SELECT DISTINCT seq, action, incident_id FROM action_log WHERE run_id = (SELECT run_id FROM r))
SELECT 'missing' AS side, e.seq, e.action, e.incident_id FROM expected e
WHERE NOT EXISTS (SELECT 1 FROM recorded x WHERE x.seq = e.seq AND x.action = e.action)
UNION ALL
SELECT 'unexpected', x.seq, x.action, x.incident_id FROM recorded x
WHERE NOT EXISTS (SELECT 1 FROM expected e WHERE e.seq = x.seq AND e.action = x.action)
