-- Tickets the pass changes, with the number of changed columns.
SELECT incident_id, CAST(count(*) AS INTEGER) AS changed_columns FROM ({snapshot_changes}) GROUP BY 1
