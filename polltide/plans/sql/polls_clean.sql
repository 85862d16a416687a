-- uses: named_rows, poll_fates
SELECT race_id, poll_no, option, poll_id, house, f.start_date, end_date, pub_date, field_days, n_resp,
       margin_error, survey_mode, 'general' AS quality, colour,
       if(count(exact_pct) = count(*), sum(exact_pct), NULL)::VARCHAR::DOUBLE AS pct
FROM named_rows JOIN poll_fates f USING (race_id, poll_no)
WHERE fate = 'kept'
GROUP BY ALL
