-- Closures: one per ticket closed by the pass.
SELECT a.seq, a.incident_id,
       'Ticket closed automatically: no confirmation from the user for a long time.' AS comment,
       '*WEB* *TicketTriage* *AutoClose* *Support:' || coalesce(u.nick_name, '') || '*' AS note_subject,
       '*WEB* Ticket closed automatically: no confirmation from the user for a long time.' AS note_text,
       'Client business process' AS reason,
       struct_pack(entity := 'functional', id := (SELECT min(id) FROM codes WHERE kind = 'functional' AND name = 'BusinessProcess')) AS functional,
       struct_pack(entity := 'subject', id := (SELECT min(id) FROM codes WHERE kind = 'subject' AND name = 'BusinessProcesses')) AS subject,
       'Ticket closed automatically' AS resolution_subject,
       'ProblemSolved' AS status, 'Closed' AS state_internal, 'Client' AS problem_side
FROM ({triage_actions}) a LEFT JOIN (SELECT * FROM support_user LIMIT 1) u ON true
WHERE a.action = 'auto_close'
