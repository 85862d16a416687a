-- uses: polls_clean
WITH sums AS (
    SELECT race_id, poll_no, poll_id, house, count(*) AS n_options,
           if(count(pct) = count(*), sum(pct::VARCHAR::DECIMAL(30, 15)), NULL) AS exact_total
    FROM polls_clean
    GROUP BY ALL
)
SELECT * EXCLUDE (exact_total), exact_total::DOUBLE AS total,
       CASE WHEN exact_total IS NULL THEN 'unknown' WHEN exact_total > 100 THEN 'over'
            WHEN exact_total < 100 THEN 'under' ELSE 'ok' END AS status
FROM sums
