-- Tickets listed two or more times.
SELECT lower(trim(incident_id)) AS incident_id, count(*) AS rows, count(DISTINCT selection_type) AS labels
FROM candidates
WHERE incident_id IS NOT NULL AND lower(trim(incident_id)) <> '00000000-0000-0000-0000-000000000000'
GROUP BY 1 HAVING count(*) >= 2
