-- uses: run_forward, model_polls, model_shares
WITH scores AS (
    SELECT p.race_id, alpha, count(DISTINCT poll_no) AS n_scored, avg((share - mean) ** 2) AS mse
    FROM model_polls p JOIN model_shares s USING (race_id, poll_no)
    JOIN run_forward f ON f.race_id = p.race_id AND f.option = s.option AND f.day = end_day - field_days
    WHERE run = 'today'
    GROUP BY ALL
)
SELECT race_id, alpha, n_scored, mse, alpha = min(if(best, alpha, NULL)) OVER (PARTITION BY race_id) AS chosen
FROM (SELECT *, mse - min(mse) OVER (PARTITION BY race_id) <= 1e-12 AS best FROM scores)
