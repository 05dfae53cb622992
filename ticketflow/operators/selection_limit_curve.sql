WITH ages AS (
    SELECT i.*, w.state_age, w.comment_age FROM incidents i JOIN ({working_day_age}) w ON w.incident_id = i.incident_id
    WHERE i.state_code = 'Active' AND i.incident_id <> '00000000-0000-0000-0000-000000000000'
),
picked AS (
    SELECT 'BusinessProcessClient' AS selection_type, state_age AS age, false AS call FROM ages WHERE state_internal = 'ClientProcess'
    UNION ALL
    SELECT 'ThirdOrFourthPriorityAwaitClientCheckMoreFiveDays', state_age, false FROM ages
    WHERE state_internal = 'AwaitClientCheck' AND priority IN (3, 4)
    UNION ALL
    SELECT 'StaleComment', comment_age, coalesce(priority IN (1, 2), false) FROM ages WHERE state_internal = 'InProgress'
),
labels AS (
    SELECT unnest(['BusinessProcessClient', 'ThirdOrFourthPriorityAwaitClientCheckMoreFiveDays', 'StaleComment']) AS selection_type
),
limits AS (
    SELECT l.selection_type, unnest(range(0, coalesce(max(p.age), 0) + 1)) AS days
    FROM labels l LEFT JOIN picked p USING (selection_type) GROUP BY l.selection_type
)
SELECT l.selection_type, CAST(l.days AS INTEGER) AS days, count(p.age) AS tickets, count(*) FILTER (p.call) AS calls
FROM limits l LEFT JOIN picked p ON p.selection_type = l.selection_type AND p.age > l.days
GROUP BY ALL
