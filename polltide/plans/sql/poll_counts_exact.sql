-- The true counts that the coverage dashboard estimates.
-- uses: polls_typed
SELECT ['sheet_month', 'sheet', 'month', 'all'][grouping(sheet, month_start) + 1] AS level, sheet, month_start,
       count(*) AS n_rows, count(DISTINCT poll) AS n_polls, count(DISTINCT house) AS n_houses
FROM (SELECT *, [sheet, poll_id] AS poll, date_trunc('month', end_date)::DATE AS month_start FROM polls_typed)
WHERE end_date IS NOT NULL
GROUP BY CUBE (sheet, month_start)
HAVING count(*) > 0
