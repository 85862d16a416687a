SELECT entry_id, form_id, created_at, rank() OVER (PARTITION BY form_id ORDER BY created_at) - 1 AS n_superseded
FROM result_entries
WHERE form_id IS NOT NULL AND created_at IS NOT NULL
QUALIFY created_at = max(created_at) OVER (PARTITION BY form_id)
