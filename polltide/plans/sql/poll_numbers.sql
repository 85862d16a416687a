-- uses: numbered_rows
SELECT race_id, poll_no, poll_id, house, start_date, end_date, margin_error, n_resp, survey_mode, matchup,
       count(*) AS n_rows
FROM numbered_rows
GROUP BY ALL
