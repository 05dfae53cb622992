-- Rows taken one at a time in seq order: a ticket's rows before its first eligible close act, the
-- close acts once, and the first flagged activation before the close books a call unless the
-- ticket already has a real call.
WITH rows AS (
    SELECT seq, lower(trim(incident_id)) AS incident_id, selection_type,
           CASE WHEN selection_type IS NULL OR selection_type = '' THEN NULL
                WHEN selection_type = 'BusinessProcessClient' THEN 1
                WHEN selection_type = 'ThirdOrFourthPriorityAwaitClientCheckMoreFiveDays' THEN 2
                WHEN selection_type = 'ThirdOrFourthPriorityAwaitClientCheckMoreFourDays' THEN 3
                ELSE 4 END AS phase,
           coalesce(create_phone_call, false) AS flag
    FROM candidates
),
eligible AS (
    SELECT r.* FROM rows r JOIN incidents i ON i.incident_id = r.incident_id
    WHERE r.phase IS NOT NULL AND r.incident_id <> '00000000-0000-0000-0000-000000000000'
      AND i.state_code = 'Active'
),
closes AS (SELECT incident_id, min(seq) AS close_seq FROM eligible WHERE phase = 1 GROUP BY 1),
acted AS (
    SELECT e.* FROM eligible e LEFT JOIN closes c ON c.incident_id = e.incident_id
    WHERE c.close_seq IS NULL OR e.seq < c.close_seq OR (e.seq = c.close_seq AND e.phase = 1)
),
called AS (
    SELECT DISTINCT lower(trim(incident_id)) AS incident_id FROM phone_calls
    WHERE phone_call_id IS NOT NULL AND phone_call_id <> '00000000-0000-0000-0000-000000000000'
),
calls AS (
    SELECT a.incident_id, min(a.seq) AS seq FROM acted a
    WHERE a.phase = 4 AND a.flag AND NOT EXISTS (SELECT 1 FROM called k WHERE k.incident_id = a.incident_id)
    GROUP BY 1
)
SELECT seq, incident_id, phase,
       CASE phase WHEN 1 THEN 'auto_close' WHEN 2 THEN 'soft_close' WHEN 3 THEN 'warn' ELSE 'activate' END AS action,
       selection_type
FROM acted
UNION ALL
SELECT c.seq, c.incident_id, 5, 'call', a.selection_type FROM calls c JOIN acted a ON a.seq = c.seq
