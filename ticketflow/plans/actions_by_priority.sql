-- Actions and distinct tickets per action and ticket priority.
SELECT a.action, i.priority, count(*) AS actions, count(DISTINCT a.incident_id) AS tickets
FROM ({triage_actions}) a JOIN incidents i ON i.incident_id = a.incident_id GROUP BY 1, 2
