-- Distinct ledger rows received more than one hour after they were logged.
SELECT run_id, seq, action, incident_id,
       CAST(floor(epoch_us(received_at) / 1000000.0 - epoch_us(logged_at) / 1000000.0) AS BIGINT) AS delay_seconds
FROM (SELECT DISTINCT * FROM action_log)
WHERE epoch_us(received_at) - epoch_us(logged_at) > 3600000000
