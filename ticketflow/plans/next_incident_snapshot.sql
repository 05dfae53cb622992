-- The ticket table after one pass at 2024-02-29 12:00:00 UTC, from the pass's actions.
WITH t AS (
    SELECT incident_id,
           bool_or(action = 'auto_close') AS closed,
           bool_or(action = 'soft_close') AS soft,
           bool_or(action = 'warn') AS warned,
           bool_or(action = 'activate') AS act
    FROM ({triage_actions}) GROUP BY incident_id
),
j AS (
    SELECT i.*, coalesce(t.closed, false) AS closed, coalesce(t.soft, false) AS soft,
           coalesce(t.warned, false) AS warned, coalesce(t.act, false) AS act,
           CASE WHEN t.closed THEN 'Closed' WHEN t.act THEN 'Awaiting' WHEN t.soft THEN 'Closed'
                ELSE i.state_internal END AS new_internal
    FROM incidents i LEFT JOIN t ON t.incident_id = i.incident_id
)
SELECT incident_id, ticket_number,
       CASE WHEN closed THEN 'Resolved' ELSE state_code END AS state_code,
       new_internal AS state_internal,
       priority, responsible_contact_id, primary_contact_id,
       CASE WHEN (closed OR act OR soft) AND new_internal IS DISTINCT FROM state_internal
            THEN TIMESTAMPTZ '2024-02-29 12:00:00+00' ELSE state_since END AS state_since,
       CASE WHEN closed OR act OR soft THEN TIMESTAMPTZ '2024-02-29 12:00:00+00' ELSE last_comment_at END AS last_comment_at,
       CASE WHEN warned THEN TIMESTAMPTZ '2024-02-29 12:00:00+00' ELSE warned_at END AS warned_at,
       CASE WHEN closed THEN 'Ticket closed automatically: no confirmation from the user for a long time.'
            WHEN act THEN 'Ticket activated because its comments are no longer current.'
            WHEN soft THEN 'The client did not confirm within 5 working days that the ticket is still relevant.'
            ELSE last_comment END AS last_comment,
       CASE WHEN closed THEN 'ProblemSolved' ELSE status END AS status,
       CASE WHEN closed THEN 'Client business process' ELSE close_reason END AS close_reason,
       CASE WHEN closed THEN 'Client' ELSE problem_side END AS problem_side,
       CASE WHEN closed THEN (SELECT min(id) FROM codes WHERE kind = 'functional' AND name = 'BusinessProcess')
            ELSE functional_id END AS functional_id,
       CASE WHEN closed THEN (SELECT min(id) FROM codes WHERE kind = 'subject' AND name = 'BusinessProcesses')
            ELSE subject_id END AS subject_id
FROM j
