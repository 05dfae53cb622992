-- Activation comments with the support account's names in the subject.
SELECT a.seq, a.incident_id, 4 AS phase,
       'Ticket activated because its comments are no longer current.' AS comment,
       '*service* *TicketTriage* *' || coalesce(a.selection_type, '') || '* *' || coalesce(u.full_name, '')
           || '* *Support:' || coalesce(u.nick_name, '') || '*' AS note_subject,
       'Ticket activated because its comments are no longer current.' AS note_text,
       'Awaiting' AS state_internal
FROM ({triage_actions}) a LEFT JOIN (SELECT * FROM support_user LIMIT 1) u ON true
WHERE a.action = 'activate'
