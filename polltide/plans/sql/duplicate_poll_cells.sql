-- uses: numbered_rows
WITH options AS (
    SELECT race_id, poll_no, raw_option, count(*) AS n_rows, count(DISTINCT [pct]) AS n_values
    FROM numbered_rows
    GROUP BY ALL
), polls AS (
    SELECT race_id, poll_no, poll_id, house, count(DISTINCT [pub_date]) AS n_pub_dates
    FROM numbered_rows
    GROUP BY ALL
)
SELECT race_id, poll_no, poll_id, house, n_pub_dates, count_if(n_rows > 1)::BIGINT AS n_repeated_options,
       count_if(n_values > 1)::BIGINT AS n_conflicting_options
FROM polls JOIN options USING (race_id, poll_no)
GROUP BY race_id, poll_no, poll_id, house, n_pub_dates
HAVING n_pub_dates > 1 OR n_repeated_options > 0
