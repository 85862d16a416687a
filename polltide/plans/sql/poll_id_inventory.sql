-- uses: polls_typed
SELECT sheet, poll_id, count(*) AS n_rows, count(DISTINCT question) AS n_questions,
       count(DISTINCT {'house': house, 'start': start_date, 'end': end_date}) AS n_fieldworks,
       n_fieldworks > 1 AS reused, min(entered_at) AS first_entered, max(entered_at) AS last_entered
FROM polls_typed
GROUP BY sheet, poll_id
