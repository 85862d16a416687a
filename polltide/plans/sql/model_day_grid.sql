-- uses: model_polls
WITH days AS (
    SELECT *, unnest(generate_series(1, DATE '2024-05-20' - first_start))::INTEGER AS day
    FROM (SELECT DISTINCT race_id, first_start FROM model_polls)
)
SELECT d.race_id, day, d.first_start + day AS est_date, count(poll_no) AS n_polls,
       coalesce(sum(n / field_days), 0) AS interviews
FROM days d LEFT JOIN model_polls p ON p.race_id = d.race_id AND end_day - field_days < day AND day <= end_day
GROUP BY ALL
