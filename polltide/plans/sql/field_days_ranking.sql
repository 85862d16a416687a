-- uses: clean_poll_list
SELECT race_id, poll_no, start_date, end_date, pub_date, field_days,
       row_number() OVER (PARTITION BY race_id ORDER BY field_days DESC, poll_no) AS place
FROM clean_poll_list
