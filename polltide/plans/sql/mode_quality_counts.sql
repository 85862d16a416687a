-- uses: polls_clean
SELECT race_id, if(grouping(survey_mode) = 1, 'total', 'mode') AS level, quality, survey_mode,
       count(*) AS n_rows, count(*) / 4 AS nominal_polls, count(DISTINCT poll_no) AS n_polls
FROM polls_clean
GROUP BY race_id, quality, ROLLUP (survey_mode)
