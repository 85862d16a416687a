-- uses: run_polls, model_shares, state_smoothed
WITH compared AS (
    SELECT p.race_id, poll_no, s.option, house, share, n, avg(mean) AS expected
    FROM run_polls p JOIN model_shares s USING (race_id, poll_no)
    JOIN state_smoothed e
        ON e.race_id = p.race_id AND e.option = s.option AND end_day - field_days < day AND day <= end_day
    WHERE run = 'today' AND NOT s.imputed
    GROUP BY ALL
)
SELECT * EXCLUDE (n), if(expected < 1, (share - expected) / sqrt(expected * (1 - expected) / (n + 1)), NULL) AS z,
       coalesce(abs(z) > 3, false) AS outlier
FROM compared
