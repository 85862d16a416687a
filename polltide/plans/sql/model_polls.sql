-- uses: run_polls
SELECT race_id, poll_no, first_start, end_day, field_days, n, imputed FROM run_polls WHERE run = 'today'
