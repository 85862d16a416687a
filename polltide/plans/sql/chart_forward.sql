-- uses: draws_summary
WITH short_names AS (
    SELECT race_id, match_text AS option, arg_min(new_text, rule_id) AS shortened
    FROM race_rules
    WHERE rule_kind = 'short_name' AND new_text IS NOT NULL
    GROUP BY ALL
)
SELECT run_id, est_date, option, coalesce(shortened, option) AS short_name, colour, mean, q025, q975,
       if(est_date = run_date, round_even(round(mean * 100, 8), 0)::BIGINT || ' % ' || short_name, NULL) AS label
FROM draws_summary JOIN sampler_runs USING (run_id) LEFT JOIN short_names USING (race_id, option)
WHERE est_date >= run_date
