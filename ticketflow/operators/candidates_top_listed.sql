-- The twenty most listed tickets.
WITH per AS (
    SELECT lower(trim(incident_id)) AS incident_id, count(*) AS rows FROM candidates
    WHERE incident_id IS NOT NULL AND lower(trim(incident_id)) <> '00000000-0000-0000-0000-000000000000'
    GROUP BY 1
),
ranked AS (SELECT row_number() OVER (ORDER BY rows DESC, incident_id) AS rank, * FROM per)
SELECT CAST(r.rank AS INTEGER) AS rank, r.incident_id, r.rows,
       r.rows / (SELECT count(*) FROM candidates) AS share, i.state_code
FROM ranked r LEFT JOIN incidents i ON i.incident_id = r.incident_id
WHERE r.rank <= 20
