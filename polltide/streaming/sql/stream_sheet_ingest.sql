-- uses: polls_typed
WITH received AS (
    SELECT sheet, entered_at, true AS accepted, end_date, pct_party, pct_candidate FROM polls_typed
    UNION ALL SELECT sheet, entered_at, false, NULL, NULL, NULL FROM poll_sheet WHERE poll_id IS NULL
)
SELECT sheet, entry_date, count(*) FILTER (accepted) AS n_accepted, count(*) FILTER (NOT accepted) AS n_quarantined,
       count(*) FILTER (accepted AND pct_party IS NULL AND pct_candidate IS NULL) AS n_without_share,
       count(*) FILTER (entry_date - end_date > 14) AS n_late
FROM (SELECT *, make_timestamp(epoch_us(entered_at))::DATE AS entry_date FROM received)
GROUP BY sheet, entry_date
