-- New calls of run run-20240229T120000Z: first flagged activation of tickets without a real call.
WITH c AS (
    SELECT a.seq, a.incident_id, md5('run-20240229T120000Z:' || a.incident_id) AS h
    FROM ({triage_actions}) a WHERE a.action = 'call'
)
SELECT c.seq, c.incident_id,
       substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-' || substr(h, 17, 4) || '-' || substr(h, 21, 12) AS phone_call_id,
       struct_pack(entity := 'incident', id := c.incident_id) AS incident,
       'Contact needed about ticket: ' || coalesce(i.ticket_number, '') AS title,
       'This call request was created automatically. Get in touch about the ticket and update its status.' AS comment,
       CASE WHEN coalesce(i.responsible_contact_id, i.primary_contact_id) IS NOT NULL
            THEN struct_pack(entity := 'contact', id := coalesce(i.responsible_contact_id, i.primary_contact_id)) END AS contact
FROM c JOIN incidents i ON i.incident_id = c.incident_id
