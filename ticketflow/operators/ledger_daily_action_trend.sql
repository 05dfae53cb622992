-- Distinct ledger rows per UTC day and action, with distinct tickets and the day's share.
WITH d AS (SELECT DISTINCT * FROM action_log),
per AS (
    SELECT CAST(logged_at AS DATE) AS day, action, count(*) AS actions, count(DISTINCT incident_id) AS tickets
    FROM d GROUP BY 1, 2
)
SELECT day, action, actions, tickets, actions / sum(actions) OVER (PARTITION BY day) AS share FROM per
