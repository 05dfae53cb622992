-- Closing-warning emails from the support account to the ticket's contact.
SELECT a.seq, a.incident_id,
       struct_pack(entity := 'incident', id := a.incident_id) AS regarding,
       (SELECT min(id) FROM codes WHERE kind = 'email_template' AND name = 'ClosingWarning') AS template_id,
       [struct_pack(entity := 'user', id := u.user_id)] AS from_party,
       [CASE WHEN coalesce(i.responsible_contact_id, i.primary_contact_id) IS NOT NULL
             THEN struct_pack(entity := 'contact', id := coalesce(i.responsible_contact_id, i.primary_contact_id)) END] AS to_party
FROM ({triage_actions}) a
JOIN incidents i ON i.incident_id = a.incident_id
CROSS JOIN (SELECT * FROM support_user LIMIT 1) u
WHERE a.action = 'warn'
