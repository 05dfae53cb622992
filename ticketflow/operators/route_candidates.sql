-- Phase and call wish of every candidate row before any guard.
SELECT seq,
       CASE WHEN selection_type IS NULL OR selection_type = '' THEN NULL
            WHEN selection_type = 'BusinessProcessClient' THEN 1
            WHEN selection_type = 'ThirdOrFourthPriorityAwaitClientCheckMoreFiveDays' THEN 2
            WHEN selection_type = 'ThirdOrFourthPriorityAwaitClientCheckMoreFourDays' THEN 3
            ELSE 4 END AS phase,
       coalesce(selection_type IS NOT NULL AND selection_type <> ''
                AND selection_type NOT IN ('BusinessProcessClient',
                                           'ThirdOrFourthPriorityAwaitClientCheckMoreFiveDays',
                                           'ThirdOrFourthPriorityAwaitClientCheckMoreFourDays')
                AND create_phone_call, false) AS wants_call
FROM candidates
