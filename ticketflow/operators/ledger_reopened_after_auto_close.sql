WITH closes AS (
    SELECT run_id, incident_id, min(logged_at) AS closed_at FROM action_log WHERE action = 'auto_close' GROUP BY ALL
),
returns AS (
    SELECT c.run_id, c.incident_id, c.closed_at, min(a.logged_at) AS back
    FROM closes c LEFT JOIN action_log a ON a.incident_id = c.incident_id AND a.run_id <> c.run_id AND a.logged_at > c.closed_at
    GROUP BY ALL
)
SELECT run_id, count(*) AS closed, count(back) AS reopened, count(back) / count(*) AS share,
       avg((epoch_us(back) - epoch_us(closed_at)) / 86400000000) AS mean_days
FROM returns GROUP BY run_id
