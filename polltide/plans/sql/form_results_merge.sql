-- uses: entry_parties
SELECT *
FROM (SELECT * FROM entry_parties QUALIFY entry_at = max(entry_at) OVER (PARTITION BY form_id))
WHERE party IS NOT NULL
