-- All four selection rules at 2024-02-29 with their default thresholds.
WITH ages AS (
    SELECT i.*, a.state_age, a.comment_age
    FROM incidents i JOIN ({working_day_age}) a ON a.incident_id = i.incident_id
    WHERE i.incident_id <> '00000000-0000-0000-0000-000000000000' AND i.state_code = 'Active'
)
SELECT incident_id, 'BusinessProcessClient' AS selection_type, false AS create_phone_call
FROM ages WHERE state_internal = 'ClientProcess' AND state_age > 10
UNION ALL
SELECT incident_id, 'ThirdOrFourthPriorityAwaitClientCheckMoreFiveDays', false
FROM ages WHERE priority IN (3, 4) AND state_internal = 'AwaitClientCheck' AND state_age > 5
UNION ALL
SELECT incident_id, 'ThirdOrFourthPriorityAwaitClientCheckMoreFourDays', false
FROM ages WHERE priority IN (3, 4) AND state_internal = 'AwaitClientCheck' AND state_age > 4 AND state_age <= 5
  AND (warned_at IS NULL OR warned_at < state_since)
UNION ALL
SELECT incident_id, 'StaleComment', coalesce(priority IN (1, 2), false)
FROM ages WHERE state_internal = 'InProgress' AND comment_age > 3
