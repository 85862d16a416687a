-- Each poll with its repaired dates and the first test that it fails.
-- uses: poll_numbers, numbered_rows, contender_coverage, field_dates_repaired
WITH publications AS (
    SELECT race_id, poll_no, count(*) AS n_pub_dates
    FROM (SELECT DISTINCT race_id, poll_no, pub_date FROM numbered_rows)
    GROUP BY ALL
)
SELECT p.race_id, p.poll_no, p.n_rows, d.start_date, d.field_days,
       CASE WHEN p.poll_no::VARCHAR IN (
                SELECT match_text FROM race_rules u WHERE u.race_id = p.race_id AND rule_kind = 'deny_number')
            THEN 'deny_number'
            WHEN NOT complete THEN 'contenders'
            WHEN field_days IS NULL OR field_days < 0 THEN 'dates'
            WHEN p.house IN (
                SELECT match_text FROM race_rules u WHERE u.race_id = p.race_id AND rule_kind = 'deny_house')
            THEN 'deny_house'
            WHEN n_pub_dates > 1 THEN 'pub_dates' ELSE 'kept' END AS fate
FROM poll_numbers p
JOIN contender_coverage USING (race_id, poll_no)
JOIN field_dates_repaired d USING (race_id, poll_no)
JOIN publications USING (race_id, poll_no)
