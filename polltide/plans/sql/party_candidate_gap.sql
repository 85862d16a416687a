-- uses: polls_typed
WITH named AS (
    SELECT * REPLACE (replace(party, '_', '-') AS party) FROM polls_typed WHERE party IS NOT NULL
), parties AS (
    SELECT sheet, poll_id, party, avg(pct_party) AS party_figure FROM named GROUP BY ALL
), candidates AS (
    SELECT sheet, poll_id, party, candidate, avg(pct_candidate) AS candidate_figure FROM named GROUP BY ALL
)
SELECT sheet, party, candidate, count(*) AS n_surveys, avg(party_figure) AS party_pct,
       avg(candidate_figure) AS candidate_pct, candidate_pct - party_pct AS gap
FROM parties JOIN candidates USING (sheet, poll_id, party)
WHERE candidate IS NOT NULL AND party_figure IS NOT NULL AND candidate_figure IS NOT NULL
GROUP BY sheet, party, candidate
