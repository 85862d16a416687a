-- uses: draws_labelled
SELECT run_id, day, option, est_date, colour, count(*) AS n_draws, avg(theta) AS mean,
       quantile_cont(theta, 0.025) AS q025, quantile_cont(theta, 0.975) AS q975
FROM draws_labelled
GROUP BY ALL
