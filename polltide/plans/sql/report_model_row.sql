-- uses: draws_summary
WITH figures AS (
    SELECT run_id, race_id, run_date, map(list(option), list(round_even(round(mean * 100, 8), 0)::BIGINT)) AS f
    FROM draws_summary JOIN sampler_runs USING (run_id)
    WHERE est_date = run_date
    GROUP BY ALL
)
SELECT run_id, race_id, run_date, 'RESULTADO' AS house, f[contenders[1]] || '%' AS first_share,
       f[contenders[2]] || '%' AS second_share, (f[contenders[1]] - f[contenders[2]])::VARCHAR AS lead_text,
       f[contenders[3]] || '%' AS third_share, f['Ns/Nc'] || '%' AS undecided_share, f['Otro'] || '%' AS other_share
FROM figures JOIN races USING (race_id)
