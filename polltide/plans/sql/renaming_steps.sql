-- Each spelling's name after every renaming rule of its race, and whether that rule changed it.
-- uses: race_rows
WITH RECURSIVE chain AS (
    SELECT *, row_number() OVER (PARTITION BY race_id ORDER BY rule_id) AS turn
    FROM race_rules
    WHERE rule_kind IN ('alias', 'contains', 'coalition') AND match_text <> '' AND new_text IS NOT NULL
), steps AS (
    SELECT race_id, raw_option, count(*) AS n_rows, 0::BIGINT AS turn, NULL::BIGINT AS rule_id,
           raw_option AS earlier, raw_option AS renamed
    FROM race_rows
    GROUP BY race_id, raw_option
    UNION ALL
    SELECT s.race_id, s.raw_option, s.n_rows, c.turn, c.rule_id, s.renamed,
           CASE WHEN c.rule_kind = 'alias' THEN replace(s.renamed, c.match_text, c.new_text)
                WHEN c.rule_kind = 'contains' AND contains(s.renamed, c.match_text) THEN c.new_text
                WHEN c.rule_kind = 'coalition' AND s.renamed = c.match_text THEN c.new_text
                ELSE s.renamed END
    FROM steps s JOIN chain c ON c.race_id = s.race_id AND c.turn = s.turn + 1
)
SELECT *, earlier <> renamed AS changed FROM steps
