-- uses: draws_summary
WITH headlines AS (
    SELECT run_id, option, race_id, run_date, mean * 100 AS pct
    FROM draws_summary JOIN sampler_runs USING (run_id)
    WHERE horizon = run_date AND est_date = run_date
    QUALIFY run_id = max(run_id) OVER (PARTITION BY race_id, run_date)
), history AS (
    SELECT run_id, lag(run_id) OVER (PARTITION BY race_id ORDER BY run_date) AS previous_run_id
    FROM (SELECT DISTINCT run_id, race_id, run_date FROM headlines)
)
SELECT h.*, previous_run_id, p.pct AS previous_pct, h.pct - p.pct AS change
FROM headlines h JOIN history USING (run_id)
LEFT JOIN headlines p ON p.run_id = previous_run_id AND p.option = h.option
