-- uses: poll_fates
WITH row_fates AS (
    SELECT r.race_id,
           CASE WHEN poll_id IS NULL THEN 'no_id'
                WHEN r.question IS NOT NULL AND r.question IS DISTINCT FROM s.question THEN 'question'
                WHEN cutoff IS NOT NULL AND (
                    start_date IS NULL OR start_date < cutoff OR (start_date = cutoff AND NOT cutoff_inclusive))
                THEN 'cutoff'
                WHEN poll_id IN (
                    SELECT match_text FROM race_rules u WHERE u.race_id = r.race_id AND rule_kind = 'deny_poll')
                THEN 'deny_poll'
                WHEN if(kind = 'party', party, candidate) IS NULL THEN 'no_option'
                WHEN if(kind = 'party', party, regexp_replace(candidate, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'))
                IN (SELECT match_text FROM race_rules u WHERE u.race_id = r.race_id AND rule_kind = 'deny_option')
                THEN 'deny_option' END AS fate,
           1 AS n_rows
    FROM races r JOIN poll_sheet s USING (sheet)
)
SELECT race_id, fate, sum(n_rows)::BIGINT AS n_rows
FROM (SELECT * FROM row_fates WHERE fate IS NOT NULL UNION ALL SELECT race_id, fate, n_rows FROM poll_fates)
GROUP BY ALL
