-- uses: named_rows
SELECT x.race_id, poll_no, renamed AS coalition,
       string_agg(DISTINCT raw_option, '|' ORDER BY raw_option) AS members,
       count(DISTINCT raw_option)::INTEGER AS n_members,
       if(count(x.pct) = count(*), sum(exact_pct), NULL)::DOUBLE AS pct,
       first(raw_option ORDER BY x.pct DESC, raw_option) FILTER (x.pct IS NOT NULL) AS top_member
FROM named_rows x
SEMI JOIN race_rules u ON u.race_id = x.race_id AND u.rule_kind = 'coalition' AND u.new_text = x.renamed
GROUP BY x.race_id, poll_no, renamed
