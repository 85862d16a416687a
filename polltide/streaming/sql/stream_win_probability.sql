-- uses: draws_labelled, draws_win_probability
SELECT run_id, option, n_draws, n_wins, prob
FROM draws_win_probability
JOIN (SELECT run_id, day, count(DISTINCT sim) AS n_draws FROM draws_labelled GROUP BY ALL) USING (run_id, day)
JOIN sampler_runs USING (run_id)
WHERE est_date = horizon
