-- uses: run_forward
SELECT race_id, day, option, est_date, weight, mean FROM run_forward WHERE run = 'today' AND alpha = 5000
