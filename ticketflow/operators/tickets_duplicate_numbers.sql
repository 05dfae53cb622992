-- Ticket numbers held by several tickets.
SELECT ticket_number, count(*) AS tickets FROM incidents WHERE ticket_number IS NOT NULL
GROUP BY 1 HAVING count(*) >= 2
