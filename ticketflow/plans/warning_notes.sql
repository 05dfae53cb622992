-- The audit note of each warning email.
SELECT a.seq, a.incident_id, 3 AS phase,
       struct_pack(entity := 'incident', id := a.incident_id) AS regarding,
       '*WEB* *TicketTriage* *WarningLetter* *' || coalesce(u.full_name, '') || '* *Support:' || coalesce(u.nick_name, '') || '*' AS note_subject,
       '*WEB* Email sent: "Support is waiting for the ticket to be marked as solved"' AS note_text
FROM ({triage_actions}) a LEFT JOIN (SELECT * FROM support_user LIMIT 1) u ON true
WHERE a.action = 'warn'
