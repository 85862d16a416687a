-- uses: run_polls, model_shares, polls_clean
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY race_id ORDER BY end_date, poll_no) AS row_no
    FROM run_polls
    WHERE run = 'today'
), debuts AS (
    SELECT race_id, option, min(row_no) AS debut FROM numbered JOIN polls_clean USING (race_id, poll_no) GROUP BY ALL
)
SELECT race_id, poll_no, row_no, end_day, field_days, n, (horizon - first_start)::INTEGER AS n_days,
       list(option ORDER BY debut, option) AS options, list(pct ORDER BY debut, option) AS pcts
FROM numbered JOIN model_shares USING (race_id, poll_no) JOIN debuts USING (race_id, option)
GROUP BY ALL
