-- uses: polls_typed
WITH paired AS (
    SELECT r.race_id, t.poll_id, t.house, t.start_date, t.end_date, t.pub_date, t.margin_error, t.n_resp,
           t.survey_mode, t.matchup,
           if(r.kind = 'party', t.party, t.candidate) AS raw_option,
           if(r.kind = 'party', t.pct_party, t.pct_candidate) AS pct,
           t.entered_at
    FROM races r JOIN polls_typed t USING (sheet)
    WHERE (r.question IS NULL OR r.question = t.question)
      AND (r.cutoff IS NULL OR t.start_date > r.cutoff OR (r.cutoff_inclusive AND t.start_date = r.cutoff))
)
SELECT p.*
FROM paired p
ANTI JOIN race_rules a ON a.race_id = p.race_id AND a.rule_kind = 'deny_poll' AND a.match_text = p.poll_id
ANTI JOIN race_rules b ON b.race_id = p.race_id AND b.rule_kind = 'deny_option' AND b.match_text = p.raw_option
WHERE raw_option IS NOT NULL
