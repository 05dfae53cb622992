-- One warning stamp per warn action, at the reference time.
SELECT seq, incident_id, TIMESTAMPTZ '2024-02-29 12:00:00+00' AS warned_at
FROM ({triage_actions}) WHERE action = 'warn'
