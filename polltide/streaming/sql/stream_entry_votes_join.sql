SELECT entry_id, form_id, e.created_at AS entry_at, v.created_at AS vote_at, party, pct, colour
FROM result_entries e JOIN result_votes v USING (entry_id) LEFT JOIN party_colours ON party_name = party
WHERE abs(epoch_us(e.created_at) - epoch_us(v.created_at)) <= 3600000000
