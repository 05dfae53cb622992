-- Rows of each stored output table of a pass.
WITH a AS ({triage_actions})
SELECT 'actions' AS table_name, count(*) AS rows FROM a
UNION ALL SELECT 'closures', count(*) FILTER (WHERE action = 'auto_close') FROM a
UNION ALL SELECT 'comments', count(*) FILTER (WHERE action IN ('soft_close', 'activate')) FROM a
UNION ALL SELECT 'emails', count(*) FILTER (WHERE action = 'warn') FROM a
UNION ALL SELECT 'notes', count(*) FILTER (WHERE action <> 'call') FROM a
UNION ALL SELECT 'warning_stamps', count(*) FILTER (WHERE action = 'warn') FROM a
UNION ALL SELECT 'new_calls', count(*) FILTER (WHERE action = 'call') FROM a
UNION ALL SELECT 'incidents_next', (SELECT count(*) FROM incidents)
