-- uses: entry_parties
WITH pairs AS (
    SELECT entry_id, form_id, lag(entry_id) OVER (PARTITION BY form_id ORDER BY entry_at, entry_id) AS previous_entry_id
    FROM (SELECT DISTINCT entry_id, form_id, entry_at FROM entry_parties)
    QUALIFY previous_entry_id IS NOT NULL
), newer AS (
    SELECT p.*, party, pct AS new_pct, true AS in_new
    FROM pairs p JOIN entry_parties v ON v.entry_id = p.entry_id
), older AS (
    SELECT p.*, party, pct AS old_pct, true AS in_old
    FROM pairs p JOIN entry_parties v ON v.entry_id = previous_entry_id
)
SELECT entry_id, party, form_id, previous_entry_id,
       CASE WHEN in_old IS NULL THEN 'added' WHEN in_new IS NULL THEN 'removed' ELSE 'changed' END AS change,
       old_pct, new_pct
FROM newer FULL JOIN older USING (entry_id, party, form_id, previous_entry_id)
WHERE party IS NOT NULL AND (change <> 'changed' OR old_pct IS DISTINCT FROM new_pct)
