-- uses: draws_labelled
WITH leads AS (
    SELECT run_id, day, est_date, 100 * a.theta - 100 * b.theta AS points, a.theta > b.theta AS ahead
    FROM draws_labelled a JOIN draws_labelled b USING (run_id, day, est_date, sim)
    JOIN sampler_runs USING (run_id) JOIN races USING (race_id)
    WHERE a.option = contenders[1] AND b.option = contenders[2]
)
SELECT run_id, day, est_date, count(*) AS n_draws, avg(points) AS lead_mean,
       quantile_cont(points, 0.025) AS lead_low, quantile_cont(points, 0.975) AS lead_high,
       avg(ahead::INTEGER) AS prob_ahead
FROM leads
GROUP BY ALL
