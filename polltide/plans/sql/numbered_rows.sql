-- Each race row with the number of its poll.
-- uses: race_rows
WITH keyed AS (
    SELECT x.* REPLACE (if(r.key_with_id, x.poll_id, NULL) AS poll_id)
    FROM race_rows x JOIN races r USING (race_id)
)
SELECT *, dense_rank() OVER (
    PARTITION BY race_id
    ORDER BY poll_id, house, start_date, end_date, margin_error, n_resp, survey_mode, matchup) AS poll_no
FROM keyed
