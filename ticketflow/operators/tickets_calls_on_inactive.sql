-- Open calls on unknown or inactive tickets.
SELECT DISTINCT p.phone_call_id, p.incident_id, i.state_code
FROM phone_calls p LEFT JOIN incidents i ON i.incident_id = p.incident_id
WHERE p.state = 'Open' AND p.phone_call_id IS NOT NULL
  AND p.phone_call_id <> '00000000-0000-0000-0000-000000000000'
  AND (i.incident_id IS NULL OR i.state_code IS DISTINCT FROM 'Active')
