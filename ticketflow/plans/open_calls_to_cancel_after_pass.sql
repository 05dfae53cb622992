SELECT DISTINCT p.phone_call_id, c.incident_id, i.ticket_number, c.seq AS close_seq
FROM phone_calls p
JOIN ({triage_actions}) c ON c.incident_id = lower(p.incident_id) AND c.action = 'auto_close'
JOIN incidents i ON i.incident_id = c.incident_id
WHERE p.state = 'Open' AND p.phone_call_id <> '00000000-0000-0000-0000-000000000000'
