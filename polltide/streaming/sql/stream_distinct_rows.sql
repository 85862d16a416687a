SELECT DISTINCT sheet, poll_id, house, start_date, end_date, question, matchup, candidate, party, pct_party,
       pct_candidate
FROM poll_sheet
WHERE poll_id IS NOT NULL
