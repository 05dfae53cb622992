-- The first failed guard of every candidate row without an action.
WITH acted AS (SELECT DISTINCT seq FROM ({triage_actions})),
closes AS (SELECT incident_id, seq FROM ({triage_actions}) WHERE action = 'auto_close'),
c AS (SELECT seq, lower(trim(incident_id)) AS id, selection_type FROM candidates)
SELECT c.seq,
       CASE WHEN c.selection_type IS NULL OR c.selection_type = '' THEN 'no_label'
            WHEN c.id IS NULL OR c.id = '00000000-0000-0000-0000-000000000000' THEN 'no_id'
            WHEN i.incident_id IS NULL THEN 'unknown_ticket'
            WHEN i.state_code IS DISTINCT FROM 'Active' THEN 'not_active'
            WHEN k.incident_id IS NOT NULL THEN 'closed_in_pass' END AS reason
FROM c LEFT JOIN incidents i ON i.incident_id = c.id
       LEFT JOIN closes k ON k.incident_id = c.id
WHERE c.seq NOT IN (SELECT seq FROM acted)
