-- uses: run_evidence
SELECT race_id, day, option, respondents FROM run_evidence WHERE run = 'today'
