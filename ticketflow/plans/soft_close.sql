-- Soft-close comments.
SELECT a.seq, a.incident_id, 2 AS phase,
       'The client did not confirm within 5 working days that the ticket is still relevant.' AS comment,
       '*WEB* *TicketTriage* *' || coalesce(u.full_name, '') || '* *Support:' || coalesce(u.nick_name, '') || '*' AS note_subject,
       '*WEB* The client did not confirm within 5 working days that the ticket is still relevant. The ticket was given the status "Closed".' AS note_text,
       'Closed' AS state_internal
FROM ({triage_actions}) a LEFT JOIN (SELECT * FROM support_user LIMIT 1) u ON true
WHERE a.action = 'soft_close'
