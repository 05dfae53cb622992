-- Candidate rows selected more than an hour before the latest selected_at of rows listed earlier.
SELECT seq, selected_at, prior_max FROM (
    SELECT seq, selected_at,
           max(selected_at) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
    FROM candidates
) WHERE epoch_us(prior_max) - epoch_us(selected_at) > 3600000000
