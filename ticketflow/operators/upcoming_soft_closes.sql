-- Tickets due for soft closing on the next working day after 2024-02-29 but not on that day.
WITH nxt AS (
    SELECT min(CAST(d AS DATE)) AS due_on
    FROM range(TIMESTAMP '2024-03-01', TIMESTAMP '2025-03-01', INTERVAL 1 DAY) t(d)
    WHERE isodow(CAST(d AS DATE)) <= 5 AND CAST(d AS DATE) NOT IN (SELECT day FROM holidays)
),
cal AS (
    SELECT CAST(d AS DATE) AS d
    FROM range((SELECT CAST(min(CAST(state_since AS DATE)) AS TIMESTAMP) FROM incidents),
               TIMESTAMP '2025-03-02', INTERVAL 1 DAY) t(d)
    WHERE isodow(CAST(d AS DATE)) <= 5 AND CAST(d AS DATE) NOT IN (SELECT day FROM holidays)
),
pop AS (
    SELECT i.incident_id, i.ticket_number, CAST(i.state_since AS DATE) AS since
    FROM incidents i
    WHERE i.state_code = 'Active' AND i.incident_id <> '00000000-0000-0000-0000-000000000000'
      AND i.priority IN (3, 4) AND i.state_internal = 'AwaitClientCheck' AND i.state_since IS NOT NULL
)
SELECT p.incident_id, p.ticket_number, n.due_on
FROM pop p, nxt n
WHERE (SELECT count(*) FROM cal c WHERE c.d > p.since AND c.d <= n.due_on) > 5
  AND NOT (SELECT count(*) FROM cal c WHERE c.d > p.since AND c.d <= DATE '2024-02-29') > 5
