-- uses: options_harmonised, race_contenders
WITH known AS (
    SELECT race_id, contender AS suggestion FROM race_contenders
    UNION SELECT race_id, match_text FROM race_rules WHERE rule_kind IN ('other', 'undecided')
), folded AS (
    SELECT o.race_id, raw_option, k.suggestion, n_rows,
           trim(regexp_replace(strip_accents(lower(raw_option)), '[\pZ\t-\r\x85]+', ' ', 'g')) AS a,
           trim(regexp_replace(strip_accents(lower(k.suggestion)), '[\pZ\t-\r\x85]+', ' ', 'g')) AS b
    FROM options_harmonised o JOIN known k USING (race_id)
    ANTI JOIN known same ON same.race_id = o.race_id AND same.suggestion = o.renamed
)
SELECT race_id, raw_option, suggestion, levenshtein(a, b)::INTEGER AS distance, n_rows
FROM folded
WHERE distance <= 2
QUALIFY row_number() OVER (PARTITION BY race_id, raw_option ORDER BY distance, suggestion) = 1
