-- uses: options_harmonised, race_contenders
WITH cells AS (
    SELECT *, list_transform([margin_error, n_resp, pct_party], lambda cell: nullif(
        regexp_extract(cell, '^[\pZ\t-\r\x85]*([+-]?[0-9]{1,9}(\.[0-9]+)?)[\pZ\t-\r\x85]*$', 1), '')) AS numbers
    FROM poll_sheet
), selected AS (
    SELECT r.race_id, if(key_with_id, s.poll_id, NULL) AS poll_id, house, start_date, end_date, pub_date,
           numbers[1]::DOUBLE AS margin_error,
           trunc(numbers[2]::DECIMAL(34, 24))::INTEGER AS n_resp,
           survey_mode, matchup, party AS raw_option,
           numbers[3]::DECIMAL(30, 15) AS exact_pct
    FROM races r JOIN cells s USING (sheet)
    ANTI JOIN race_rules a ON a.race_id = r.race_id AND a.rule_kind = 'deny_poll' AND a.match_text = s.poll_id
    ANTI JOIN race_rules b ON b.race_id = r.race_id AND b.rule_kind = 'deny_option' AND b.match_text = s.party
    WHERE kind = 'party' AND s.poll_id IS NOT NULL AND party IS NOT NULL
      AND (r.question IS NULL OR r.question = s.question)
      AND (cutoff IS NULL OR start_date > cutoff OR (cutoff_inclusive AND start_date = cutoff))
), numbered AS (
    SELECT *, dense_rank() OVER (
        PARTITION BY race_id
        ORDER BY poll_id, house, start_date, end_date, margin_error, n_resp, survey_mode, matchup) AS poll_no
    FROM selected JOIN options_harmonised USING (race_id, raw_option)
), sound AS (
    SELECT x.race_id, poll_no
    FROM numbered x LEFT JOIN race_contenders c ON c.race_id = x.race_id AND c.contender = x.renamed
    GROUP BY x.race_id, poll_no
    HAVING count(DISTINCT [pub_date]) = 1
       AND count(DISTINCT contender) = (SELECT count(*) FROM race_contenders k WHERE k.race_id = x.race_id)
)
SELECT x.race_id, x.poll_no, option, poll_id, house,
       if(x.start_date = end_date, x.start_date - 1, x.start_date) AS start_date, end_date, pub_date,
       greatest(end_date - x.start_date, 1)::INTEGER AS field_days, n_resp, margin_error, survey_mode,
       'general' AS quality, colour, sum(exact_pct)::DOUBLE AS pct
FROM numbered x JOIN sound USING (race_id, poll_no)
ANTI JOIN race_rules a ON a.race_id = x.race_id AND a.rule_kind = 'deny_house' AND a.match_text = x.house
ANTI JOIN race_rules b
    ON b.race_id = x.race_id AND b.rule_kind = 'deny_number' AND b.match_text = x.poll_no::VARCHAR
WHERE end_date >= x.start_date AND exact_pct IS NOT NULL
GROUP BY ALL
