-- uses: clean_poll_list
SELECT *, n_periods / sum(n_periods) OVER (PARTITION BY race_id) AS share
FROM (
    SELECT race_id, field_days, count(DISTINCT [start_date, end_date, pub_date]) AS n_periods,
           count(*) AS n_polls
    FROM clean_poll_list
    GROUP BY ALL
)
