-- One selection rule at 2024-02-29 with its default thresholds.
SELECT incident_id, selection_type FROM ({selection_candidates}) WHERE selection_type = 'BusinessProcessClient'
