-- Select candidates at 2024-02-29 12:00 UTC, number them in (incident_id, selection_type) order,
-- then triage that list.
WITH candidates AS (
    SELECT row_number() OVER (ORDER BY incident_id, selection_type) - 1 AS seq,
           incident_id, selection_type, create_phone_call, TIMESTAMPTZ '2024-02-29 12:00:00+00' AS selected_at
    FROM ({selection_candidates})
)
SELECT * FROM ({triage_actions})
