-- uses: polls_typed, named_rows, renaming_steps
WITH sheet_rows AS (
    SELECT race_id, poll_id, house, if(kind = 'party', party, candidate) AS raw_option
    FROM races JOIN polls_typed USING (sheet)
), subjects AS (
    SELECT race_id, 'deny_poll' AS rule_kind, poll_id AS match_text FROM sheet_rows
    UNION ALL SELECT race_id, 'deny_house', house FROM sheet_rows
    UNION ALL SELECT race_id, 'deny_option', raw_option FROM sheet_rows
    UNION ALL SELECT race_id, 'deny_number', poll_no::VARCHAR FROM named_rows
    UNION ALL SELECT race_id, unnest(['other', 'undecided']), renamed FROM named_rows
    UNION ALL SELECT race_id, unnest(['colour', 'short_name']), option FROM named_rows
)
SELECT rule_id, race_id, rule_kind, coalesce(n_matched, n_changed, 0)::BIGINT AS n_rows
FROM race_rules
LEFT JOIN (SELECT *, count(*) AS n_matched FROM subjects GROUP BY ALL) USING (race_id, rule_kind, match_text)
LEFT JOIN (SELECT rule_id, sum(n_rows) AS n_changed FROM renaming_steps WHERE changed GROUP BY ALL) USING (rule_id)
