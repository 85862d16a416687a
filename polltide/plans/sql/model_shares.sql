-- uses: run_shares
SELECT race_id, poll_no, option, pct, imputed, share FROM run_shares WHERE run = 'today'
