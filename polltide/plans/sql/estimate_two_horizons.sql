-- uses: run_forward
SELECT race_id, run, option, horizon, n_polls, day AS n_days, mean,
       sqrt(mean * (1 - mean) / (sum(weight) OVER (PARTITION BY run_no) + 1)) AS sd
FROM run_forward
WHERE run <> 'replay' AND alpha = 5000 AND est_date = horizon
