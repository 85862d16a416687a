-- Each run's polls on its day axis, with their sample sizes filled in.
-- uses: run_rows
WITH runs AS (
    SELECT run_no, min(start_date) AS first_start, max(field_days) AS longest,
           round_even(avg(n_resp) FILTER (n_resp >= 1), 0) AS mean_size
    FROM run_rows
    GROUP BY run_no
)
SELECT DISTINCT run_no, run, race_id, horizon, poll_no, house, end_date, first_start, field_days,
       greatest(end_date - first_start + 1, longest)::INTEGER AS end_day,
       coalesce(n_resp, 0) < 1 AS imputed, if(imputed, mean_size, n_resp)::INTEGER AS n
FROM run_rows JOIN runs USING (run_no)
WHERE mean_size IS NOT NULL
