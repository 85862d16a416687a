-- uses: clean_poll_list
SELECT race_id, start_date, end_date, pub_date, count(*) AS n_polls,
       (greatest(start_date, end_date, pub_date) - DATE '2024-05-20')::INTEGER AS days_ahead
FROM clean_poll_list
WHERE days_ahead > 0
GROUP BY ALL
