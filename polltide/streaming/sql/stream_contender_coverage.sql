-- uses: poll_numbers, contender_coverage, named_rows, race_contenders
WITH sightings AS (
    SELECT x.race_id, poll_no, contender, min(entered_at) AS first_seen
    FROM named_rows x LEFT JOIN race_contenders c ON c.race_id = x.race_id AND contender = renamed
    GROUP BY ALL
)
SELECT race_id, poll_id, house, start_date, end_date, margin_error, n_resp, survey_mode, matchup,
       coalesce(max(first_seen) FILTER (contender IS NOT NULL), min(first_seen)) AS complete_at
FROM poll_numbers JOIN contender_coverage USING (race_id, poll_no) JOIN sightings USING (race_id, poll_no)
WHERE complete
GROUP BY race_id, poll_id, house, start_date, end_date, margin_error, n_resp, survey_mode, matchup
