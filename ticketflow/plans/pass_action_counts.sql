-- Actions and distinct tickets per phase, action and label, over the pass's actions.
SELECT phase, action, selection_type, count(*) AS actions, count(DISTINCT incident_id) AS tickets
FROM ({triage_actions}) GROUP BY 1, 2, 3
