-- uses: run_polls, model_shares
WITH shares AS (
    SELECT race_id, end_date, n, option, share
    FROM run_polls JOIN model_shares USING (race_id, poll_no)
    WHERE run = 'today'
), grid AS (
    SELECT race_id, option, first_end + unnest(generate_series(0, DATE '2024-05-20' - first_end))::INTEGER AS avg_date
    FROM (SELECT race_id, option, min(end_date) AS first_end FROM shares GROUP BY ALL)
)
SELECT g.race_id, avg_date, g.option, count(n) AS n_polls, 100 * sum(n * share) / sum(n) AS pct
FROM grid g
LEFT JOIN shares s ON s.race_id = g.race_id AND s.option = g.option AND end_date BETWEEN avg_date - 13 AND avg_date
GROUP BY ALL
