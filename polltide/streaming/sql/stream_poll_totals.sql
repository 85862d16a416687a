-- uses: polls_typed
WITH sums AS (
    SELECT sheet, poll_id, question, matchup, count(*) AS n_rows, count(*) - count(amount) AS n_missing,
           if(count(*) = count(amount), sum(amount), NULL) AS exact_total, max(entered_at) AS last_entered
    FROM (SELECT *, coalesce(pct_candidate, pct_party)::VARCHAR::DECIMAL(30, 15) AS amount FROM polls_typed)
    GROUP BY ALL
)
SELECT sheet, poll_id, question, matchup, n_rows, n_missing, exact_total::DOUBLE AS total,
       CASE WHEN exact_total IS NULL THEN 'unknown' WHEN exact_total > 100 THEN 'over'
            WHEN exact_total < 100 THEN 'under' ELSE 'ok' END AS status,
       last_entered
FROM sums
