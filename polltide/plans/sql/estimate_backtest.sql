-- uses: run_forward, polls_clean
SELECT f.race_id, horizon AS as_of, f.option, n_polls AS n_used, mean, count(pct) AS n_test,
       avg(pct) / 100 AS observed, abs(mean - observed) AS abs_error
FROM run_forward f
LEFT JOIN polls_clean p ON p.race_id = f.race_id AND p.option = f.option
    AND end_date BETWEEN horizon AND horizon + 6 AND pct BETWEEN 0 AND 100
WHERE run = 'replay' AND est_date = horizon
GROUP BY f.race_id, horizon, f.option, n_polls, mean
