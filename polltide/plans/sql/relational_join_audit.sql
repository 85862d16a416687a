SELECT 'entry_without_votes' AS issue, entry_id AS record_id FROM result_entries ANTI JOIN result_votes USING (entry_id)
UNION SELECT 'entry_without_form', entry_id FROM result_entries ANTI JOIN survey_forms USING (form_id)
UNION SELECT 'entry_without_time', entry_id FROM result_entries WHERE created_at IS NULL
UNION SELECT 'votes_without_entry', entry_id FROM result_votes ANTI JOIN result_entries USING (entry_id)
UNION SELECT 'repeated_party', entry_id FROM result_votes GROUP BY entry_id, party HAVING count(party) > 1
UNION SELECT 'party_without_colour', entry_id FROM result_votes LEFT JOIN party_colours ON party_name = party
      WHERE party IS NOT NULL AND colour IS NULL
UNION SELECT 'form_without_entries', form_id FROM survey_forms ANTI JOIN result_entries USING (form_id)
UNION SELECT 'form_without_design', form_id FROM survey_forms ANTI JOIN survey_designs USING (form_id)
UNION SELECT 'several_designs', form_id FROM survey_forms JOIN survey_designs USING (form_id)
      GROUP BY form_id HAVING count(*) > 1
