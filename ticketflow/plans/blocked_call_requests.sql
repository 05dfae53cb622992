-- Flagged activations of tickets that already have a real call.
WITH calls AS (
    SELECT lower(trim(incident_id)) AS incident_id, count(DISTINCT phone_call_id) AS existing_calls
    FROM phone_calls WHERE phone_call_id IS NOT NULL AND phone_call_id <> '00000000-0000-0000-0000-000000000000'
    GROUP BY 1
)
SELECT a.seq, a.incident_id, k.existing_calls
FROM ({triage_actions}) a
JOIN candidates c ON c.seq = a.seq
JOIN calls k ON k.incident_id = a.incident_id
WHERE a.action = 'activate' AND c.create_phone_call
