-- uses: renaming_steps
WITH renamed AS (
    SELECT * FROM renaming_steps QUALIFY turn = max(turn) OVER (PARTITION BY race_id, raw_option)
), lumped AS (
    SELECT n.race_id, raw_option, renamed, n_rows,
           CASE WHEN bool_or(rule_kind = 'other') THEN 'Otro'
                WHEN bool_or(rule_kind = 'undecided') THEN 'Ns/Nc' ELSE renamed END AS option
    FROM renamed n LEFT JOIN race_rules u ON u.race_id = n.race_id AND u.match_text = n.renamed
    GROUP BY n.race_id, raw_option, renamed, n_rows
), colours AS (
    SELECT race_id, match_text AS option, new_text AS colour
    FROM race_rules
    WHERE rule_kind = 'colour'
    QUALIFY rule_id = min(rule_id) OVER (PARTITION BY race_id, match_text)
)
SELECT race_id, raw_option, renamed, option, colour, n_rows FROM lumped LEFT JOIN colours USING (race_id, option)
