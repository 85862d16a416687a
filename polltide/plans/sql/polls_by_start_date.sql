-- uses: clean_poll_list
SELECT *, row_number() OVER (PARTITION BY race_id ORDER BY start_date)::INTEGER AS date_place,
       row_number() OVER (PARTITION BY race_id ORDER BY n_polls DESC, start_date)::INTEGER AS count_place
FROM (SELECT race_id, start_date, count(*) AS n_polls FROM clean_poll_list GROUP BY ALL)
