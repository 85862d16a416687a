-- uses: report_poll_table, state_smoothed
WITH figures AS (
    SELECT race_id, map(list(option), list(round_even(round(mean * 100, 8), 0)::BIGINT)) AS f
    FROM state_smoothed
    WHERE est_date = DATE '2024-05-20'
    GROUP BY race_id
), stacked AS (
    SELECT race_id, row_no AS position, row_no::VARCHAR AS number_text, * EXCLUDE (race_id, poll_no, row_no)
    FROM report_poll_table
    UNION ALL
    SELECT race_id, n_polls + 1, '', 'RESULTADO', f[contenders[1]] || '%', f[contenders[2]] || '%',
           (f[contenders[1]] - f[contenders[2]])::VARCHAR, f[contenders[3]] || '%', f['Ns/Nc'] || '%',
           f['Otro'] || '%', '', '', '', ''
    FROM figures JOIN races USING (race_id)
    JOIN (SELECT race_id, count(*) AS n_polls FROM report_poll_table GROUP BY ALL) USING (race_id)
)
SELECT race_id, position, (position + 9) // 10 AS page, * EXCLUDE (race_id, position) FROM stacked
