-- Actions of one batch triage pass, stated set by set: first close per ticket, phase 2-4 rows of
-- tickets not closed, and the first flagged activation of tickets without a real call.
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
    WHERE r.phase IS NOT NULL
      AND r.incident_id <> '00000000-0000-0000-0000-000000000000'
      AND i.state_code = 'Active'
),
closes AS (SELECT incident_id, min(seq) AS seq FROM eligible WHERE phase = 1 GROUP BY incident_id),
open_rows AS (
    SELECT e.* FROM eligible e
    WHERE NOT EXISTS (SELECT 1 FROM closes c WHERE c.incident_id = e.incident_id)
),
called AS (
    SELECT DISTINCT lower(trim(incident_id)) AS incident_id FROM phone_calls
    WHERE phone_call_id IS NOT NULL AND phone_call_id <> '00000000-0000-0000-0000-000000000000'
),
calls AS (
    SELECT o.incident_id, min(o.seq) AS seq FROM open_rows o
    WHERE o.phase = 4 AND o.flag
      AND NOT EXISTS (SELECT 1 FROM called k WHERE k.incident_id = o.incident_id)
    GROUP BY o.incident_id
)
SELECT seq, incident_id, 1 AS phase, 'auto_close' AS action, 'BusinessProcessClient' AS selection_type
FROM closes
UNION ALL
SELECT seq, incident_id, phase,
       CASE phase WHEN 2 THEN 'soft_close' WHEN 3 THEN 'warn' ELSE 'activate' END AS action,
       selection_type
FROM open_rows WHERE phase IN (2, 3, 4)
UNION ALL
SELECT c.seq, c.incident_id, 5 AS phase, 'call' AS action, o.selection_type
FROM calls c JOIN open_rows o ON o.seq = c.seq
