-- Tickets with two or more distinct open calls.
SELECT incident_id, count(DISTINCT phone_call_id) AS open_calls, min(created_at) AS first_created_at
FROM phone_calls
WHERE state = 'Open' AND phone_call_id IS NOT NULL AND phone_call_id <> '00000000-0000-0000-0000-000000000000'
GROUP BY incident_id HAVING count(DISTINCT phone_call_id) >= 2
