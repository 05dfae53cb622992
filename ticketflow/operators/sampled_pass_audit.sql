-- Per action kind, the 50 actions with the smallest MD5 of 'audit:' || seq || ':' || action.
SELECT seq, incident_id, phase, action, selection_type, CAST(sample_rank AS INTEGER) AS sample_rank FROM (
    SELECT *, row_number() OVER (PARTITION BY action ORDER BY md5('audit:' || CAST(seq AS VARCHAR) || ':' || action), seq) AS sample_rank
    FROM ({triage_actions})
) WHERE sample_rank <= 50
