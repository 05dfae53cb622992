-- One line per run.
WITH d AS (SELECT DISTINCT * FROM action_log),
raw AS (SELECT run_id, count(*) AS n FROM action_log GROUP BY 1)
SELECT d.run_id, count(*) AS actions, count(DISTINCT d.incident_id) AS tickets,
       min(d.logged_at) AS first_logged_at, max(d.logged_at) AS last_logged_at,
       count(*) FILTER (WHERE epoch_us(d.received_at) - epoch_us(d.logged_at) > 3600000000) AS late_rows,
       any_value(raw.n) - count(*) AS copies
FROM d JOIN raw ON raw.run_id = d.run_id
GROUP BY d.run_id
