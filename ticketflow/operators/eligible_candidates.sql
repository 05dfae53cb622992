-- Candidate rows passing the label, id and active-ticket guards, repeats kept.
SELECT c.seq, lower(trim(c.incident_id)) AS incident_id, c.selection_type,
       CASE WHEN c.selection_type = 'BusinessProcessClient' THEN 1
            WHEN c.selection_type = 'ThirdOrFourthPriorityAwaitClientCheckMoreFiveDays' THEN 2
            WHEN c.selection_type = 'ThirdOrFourthPriorityAwaitClientCheckMoreFourDays' THEN 3
            ELSE 4 END AS phase,
       coalesce(c.create_phone_call, false) AS create_phone_call
FROM candidates c JOIN incidents i ON i.incident_id = lower(trim(c.incident_id))
WHERE c.selection_type IS NOT NULL AND c.selection_type <> ''
  AND lower(trim(c.incident_id)) <> '00000000-0000-0000-0000-000000000000'
  AND i.state_code = 'Active'
