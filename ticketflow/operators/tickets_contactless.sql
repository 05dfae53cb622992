-- Active tickets with no usable contact.
SELECT incident_id, ticket_number, priority FROM incidents
WHERE state_code = 'Active'
  AND (responsible_contact_id IS NULL OR responsible_contact_id = '00000000-0000-0000-0000-000000000000')
  AND (primary_contact_id IS NULL OR primary_contact_id = '00000000-0000-0000-0000-000000000000')
