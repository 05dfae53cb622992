-- Every note of the pass.
SELECT a.seq, a.incident_id, a.phase,
       CASE a.action
           WHEN 'auto_close' THEN '*WEB* *TicketTriage* *AutoClose* *Support:' || coalesce(u.nick_name, '') || '*'
           WHEN 'soft_close' THEN '*WEB* *TicketTriage* *' || coalesce(u.full_name, '') || '* *Support:' || coalesce(u.nick_name, '') || '*'
           WHEN 'warn' THEN '*WEB* *TicketTriage* *WarningLetter* *' || coalesce(u.full_name, '') || '* *Support:' || coalesce(u.nick_name, '') || '*'
           ELSE '*service* *TicketTriage* *' || coalesce(a.selection_type, '') || '* *' || coalesce(u.full_name, '') || '* *Support:' || coalesce(u.nick_name, '') || '*'
       END AS note_subject,
       CASE a.action
           WHEN 'auto_close' THEN '*WEB* Ticket closed automatically: no confirmation from the user for a long time.'
           WHEN 'soft_close' THEN '*WEB* The client did not confirm within 5 working days that the ticket is still relevant. The ticket was given the status "Closed".'
           WHEN 'warn' THEN '*WEB* Email sent: "Support is waiting for the ticket to be marked as solved"'
           ELSE 'Ticket activated because its comments are no longer current.'
       END AS note_text
FROM ({triage_actions}) a LEFT JOIN (SELECT * FROM support_user LIMIT 1) u ON true
WHERE a.action <> 'call'
