-- Warning emails and distinct tickets per recipient contact.
SELECT coalesce(i.responsible_contact_id, i.primary_contact_id) AS contact_id,
       count(*) AS emails, count(DISTINCT a.incident_id) AS tickets
FROM ({triage_actions}) a JOIN incidents i ON i.incident_id = a.incident_id
WHERE a.action = 'warn'
GROUP BY 1
