-- The candidate list with ids trimmed and lower-cased, everything else as given.
SELECT seq, lower(trim(incident_id)) AS incident_id, selection_type, create_phone_call, selected_at FROM candidates
