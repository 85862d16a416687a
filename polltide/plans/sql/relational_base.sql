WITH joined AS (
    SELECT form_id, entry_id, party, pct, colour, n_resp, margin_error, survey_mode,
           e.created_at AS entry_at, v.created_at AS vote_at, d.created_at AS design_at
    FROM result_entries e
    JOIN result_votes v USING (entry_id)
    LEFT JOIN survey_designs d USING (form_id)
    LEFT JOIN party_colours ON party_name = party
    QUALIFY entry_at = max(e.created_at) OVER (PARTITION BY form_id)
)
SELECT form_id, entry_id, race_id, house, start_date, end_date, party, pct, colour, n_resp, margin_error,
       survey_mode, entry_at, vote_at, design_at, created_at AS form_at
FROM joined JOIN survey_forms USING (form_id)
