-- Each dated entry's votes by party, where a missing party counts as one.
SELECT form_id, entry_id, party, e.created_at AS entry_at, count(*) AS n_votes, max(pct) FILTER (isfinite(pct)) AS pct
FROM result_entries e JOIN result_votes USING (entry_id)
WHERE form_id IS NOT NULL AND e.created_at IS NOT NULL
GROUP BY ALL
