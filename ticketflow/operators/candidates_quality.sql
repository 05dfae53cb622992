-- Rows having each of ten data problems.
WITH c AS (
    SELECT *, max(selected_at) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
    FROM candidates
),
known AS (SELECT incident_id FROM incidents)
SELECT issue, rows FROM (
    SELECT 'null_id' AS issue, count(*) FILTER (WHERE incident_id IS NULL) AS rows FROM c
    UNION ALL SELECT 'nil_id', count(*) FILTER (WHERE lower(trim(incident_id)) = '00000000-0000-0000-0000-000000000000') FROM c
    UNION ALL SELECT 'upper_case_id', count(*) FILTER (WHERE incident_id <> lower(incident_id)) FROM c
    UNION ALL SELECT 'unknown_ticket', count(*) FILTER (
        WHERE incident_id IS NOT NULL AND lower(trim(incident_id)) <> '00000000-0000-0000-0000-000000000000'
          AND lower(trim(incident_id)) NOT IN (SELECT incident_id FROM known)) FROM c
    UNION ALL SELECT 'null_label', count(*) FILTER (WHERE selection_type IS NULL) FROM c
    UNION ALL SELECT 'empty_label', count(*) FILTER (WHERE selection_type = '') FROM c
    UNION ALL SELECT 'blank_label', count(*) FILTER (WHERE selection_type <> '' AND regexp_full_match(selection_type, '[\s\p{Z}\x0B\x85]+')) FROM c
    UNION ALL SELECT 'label_variant', count(*) FILTER (
        WHERE selection_type NOT IN ('BusinessProcessClient', 'ThirdOrFourthPriorityAwaitClientCheckMoreFiveDays',
                                     'ThirdOrFourthPriorityAwaitClientCheckMoreFourDays')
          AND lower(regexp_replace(selection_type, '^[\s\p{Z}\x0B\x85]+|[\s\p{Z}\x0B\x85]+$', '', 'g')) IN (
              'businessprocessclient', 'thirdorfourthpriorityawaitclientcheckmorefivedays',
              'thirdorfourthpriorityawaitclientcheckmorefourdays')) FROM c
    UNION ALL SELECT 'null_flag', count(*) FILTER (WHERE create_phone_call IS NULL) FROM c
    UNION ALL SELECT 'late_row', count(*) FILTER (WHERE epoch_us(prior_max) - epoch_us(selected_at) > 3600000000) FROM c
)
