-- The prepared rows that each model run uses: the report date's, election day's and those of past Mondays.
-- uses: polls_clean
WITH runs AS (
    SELECT race_id, 'today' AS run, DATE '2024-05-20' AS horizon FROM races
    UNION ALL SELECT race_id, 'election', election_date FROM races
    UNION ALL SELECT race_id, 'replay', DATE '2024-04-01' + 7 * unnest(range(7))::INTEGER FROM races
)
SELECT *, dense_rank() OVER (ORDER BY race_id, run, horizon) AS run_no
FROM polls_clean JOIN runs USING (race_id)
WHERE end_date < horizon AND (run <> 'replay' OR pub_date <= horizon)
