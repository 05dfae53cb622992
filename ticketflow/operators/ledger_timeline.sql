-- Each ticket's distinct ledger actions in (logged_at, run_id, seq, phase) order.
SELECT incident_id,
       list(action ORDER BY logged_at, run_id, seq, phase) AS actions,
       count(DISTINCT run_id) AS passes,
       arg_max(action, (logged_at, run_id, seq, phase)) AS last_action
FROM (SELECT DISTINCT * FROM action_log)
GROUP BY incident_id
