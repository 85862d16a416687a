-- uses: polls_clean
SELECT race_id, option, n_rows, n_polls, n_rows / n_polls AS coverage,
       row_number() OVER (PARTITION BY race_id ORDER BY n_rows DESC, option)::INTEGER AS place
FROM (SELECT race_id, option, count(*) AS n_rows FROM polls_clean GROUP BY ALL)
JOIN (SELECT race_id, count(DISTINCT poll_no) AS n_polls FROM polls_clean GROUP BY ALL) USING (race_id)
