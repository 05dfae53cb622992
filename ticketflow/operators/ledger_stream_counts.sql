-- Distinct ledger rows and distinct tickets per run and action.
SELECT run_id, action, count(*) AS actions, count(DISTINCT incident_id) AS tickets
FROM (SELECT DISTINCT * FROM action_log) GROUP BY 1, 2
