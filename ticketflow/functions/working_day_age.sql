-- Working days (Monday-Friday, not holidays) in (date(t), 2024-02-29] for state_since and
-- last_comment_at, counted day by day over a calendar.
WITH bounds AS (
    SELECT least(min(CAST(state_since AS DATE)), min(CAST(last_comment_at AS DATE)), DATE '2024-02-29') AS lo
    FROM incidents
),
cal AS (
    SELECT CAST(d AS DATE) AS d
    FROM bounds, range(CAST(bounds.lo AS TIMESTAMP), TIMESTAMP '2024-03-01', INTERVAL 1 DAY) t(d)
),
work AS (
    SELECT d FROM cal
    WHERE isodow(d) <= 5 AND d NOT IN (SELECT day FROM holidays)
)
SELECT i.incident_id,
       CASE WHEN i.state_since IS NULL THEN NULL ELSE
           CAST((SELECT count(*) FROM work w WHERE w.d > CAST(i.state_since AS DATE)) AS INTEGER) END AS state_age,
       CASE WHEN i.last_comment_at IS NULL THEN NULL ELSE
           CAST((SELECT count(*) FROM work w WHERE w.d > CAST(i.last_comment_at AS DATE)) AS INTEGER) END AS comment_age
FROM incidents i
