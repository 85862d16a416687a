-- Each run's respondents for every day and option.
-- uses: run_polls, run_shares
WITH days AS (
    SELECT *, unnest(generate_series(1, horizon - first_start))::INTEGER AS day
    FROM (SELECT run_no, run, race_id, horizon, first_start, count(*) AS n_polls FROM run_polls GROUP BY ALL)
), covered AS (
    SELECT run_no, day, option, sum(n / field_days * share) AS heard
    FROM (SELECT *, unnest(generate_series(end_day - field_days + 1, end_day)) AS day FROM run_polls)
    JOIN run_shares USING (run_no, poll_no)
    GROUP BY ALL
)
SELECT d.*, first_start + d.day AS est_date, option, coalesce(heard, 0) AS respondents
FROM days d
JOIN (SELECT DISTINCT run_no, option FROM run_shares) USING (run_no)
LEFT JOIN covered USING (run_no, day, option)
