-- One row per ticket and field that the pass changes, values as text (timestamps in UTC).
WITH snap AS ({next_incident_snapshot})
SELECT o.incident_id, 'ticket_number' AS column_name, CAST(o.ticket_number AS VARCHAR) AS old_value, CAST(n.ticket_number AS VARCHAR) AS new_value
FROM incidents o JOIN snap n ON n.incident_id = o.incident_id
WHERE o.ticket_number IS DISTINCT FROM n.ticket_number
UNION ALL
SELECT o.incident_id, 'state_code' AS column_name, CAST(o.state_code AS VARCHAR) AS old_value, CAST(n.state_code AS VARCHAR) AS new_value
FROM incidents o JOIN snap n ON n.incident_id = o.incident_id
WHERE o.state_code IS DISTINCT FROM n.state_code
UNION ALL
SELECT o.incident_id, 'state_internal' AS column_name, CAST(o.state_internal AS VARCHAR) AS old_value, CAST(n.state_internal AS VARCHAR) AS new_value
FROM incidents o JOIN snap n ON n.incident_id = o.incident_id
WHERE o.state_internal IS DISTINCT FROM n.state_internal
UNION ALL
SELECT o.incident_id, 'priority' AS column_name, CAST(o.priority AS VARCHAR) AS old_value, CAST(n.priority AS VARCHAR) AS new_value
FROM incidents o JOIN snap n ON n.incident_id = o.incident_id
WHERE o.priority IS DISTINCT FROM n.priority
UNION ALL
SELECT o.incident_id, 'responsible_contact_id' AS column_name, CAST(o.responsible_contact_id AS VARCHAR) AS old_value, CAST(n.responsible_contact_id AS VARCHAR) AS new_value
FROM incidents o JOIN snap n ON n.incident_id = o.incident_id
WHERE o.responsible_contact_id IS DISTINCT FROM n.responsible_contact_id
UNION ALL
SELECT o.incident_id, 'primary_contact_id' AS column_name, CAST(o.primary_contact_id AS VARCHAR) AS old_value, CAST(n.primary_contact_id AS VARCHAR) AS new_value
FROM incidents o JOIN snap n ON n.incident_id = o.incident_id
WHERE o.primary_contact_id IS DISTINCT FROM n.primary_contact_id
UNION ALL
SELECT o.incident_id, 'state_since' AS column_name, strftime(o.state_since, '%Y-%m-%d %H:%M:%S') AS old_value, strftime(n.state_since, '%Y-%m-%d %H:%M:%S') AS new_value
FROM incidents o JOIN snap n ON n.incident_id = o.incident_id
WHERE o.state_since IS DISTINCT FROM n.state_since
UNION ALL
SELECT o.incident_id, 'last_comment_at' AS column_name, strftime(o.last_comment_at, '%Y-%m-%d %H:%M:%S') AS old_value, strftime(n.last_comment_at, '%Y-%m-%d %H:%M:%S') AS new_value
FROM incidents o JOIN snap n ON n.incident_id = o.incident_id
WHERE o.last_comment_at IS DISTINCT FROM n.last_comment_at
UNION ALL
SELECT o.incident_id, 'warned_at' AS column_name, strftime(o.warned_at, '%Y-%m-%d %H:%M:%S') AS old_value, strftime(n.warned_at, '%Y-%m-%d %H:%M:%S') AS new_value
FROM incidents o JOIN snap n ON n.incident_id = o.incident_id
WHERE o.warned_at IS DISTINCT FROM n.warned_at
UNION ALL
SELECT o.incident_id, 'last_comment' AS column_name, CAST(o.last_comment AS VARCHAR) AS old_value, CAST(n.last_comment AS VARCHAR) AS new_value
FROM incidents o JOIN snap n ON n.incident_id = o.incident_id
WHERE o.last_comment IS DISTINCT FROM n.last_comment
UNION ALL
SELECT o.incident_id, 'status' AS column_name, CAST(o.status AS VARCHAR) AS old_value, CAST(n.status AS VARCHAR) AS new_value
FROM incidents o JOIN snap n ON n.incident_id = o.incident_id
WHERE o.status IS DISTINCT FROM n.status
UNION ALL
SELECT o.incident_id, 'close_reason' AS column_name, CAST(o.close_reason AS VARCHAR) AS old_value, CAST(n.close_reason AS VARCHAR) AS new_value
FROM incidents o JOIN snap n ON n.incident_id = o.incident_id
WHERE o.close_reason IS DISTINCT FROM n.close_reason
UNION ALL
SELECT o.incident_id, 'problem_side' AS column_name, CAST(o.problem_side AS VARCHAR) AS old_value, CAST(n.problem_side AS VARCHAR) AS new_value
FROM incidents o JOIN snap n ON n.incident_id = o.incident_id
WHERE o.problem_side IS DISTINCT FROM n.problem_side
UNION ALL
SELECT o.incident_id, 'functional_id' AS column_name, CAST(o.functional_id AS VARCHAR) AS old_value, CAST(n.functional_id AS VARCHAR) AS new_value
FROM incidents o JOIN snap n ON n.incident_id = o.incident_id
WHERE o.functional_id IS DISTINCT FROM n.functional_id
UNION ALL
SELECT o.incident_id, 'subject_id' AS column_name, CAST(o.subject_id AS VARCHAR) AS old_value, CAST(n.subject_id AS VARCHAR) AS new_value
FROM incidents o JOIN snap n ON n.incident_id = o.incident_id
WHERE o.subject_id IS DISTINCT FROM n.subject_id
