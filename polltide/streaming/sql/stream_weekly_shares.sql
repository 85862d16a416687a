-- uses: named_rows, race_contenders
SELECT x.race_id, date_trunc('week', end_date)::DATE AS week_start, contender AS option, count(*) AS n_rows,
       avg(pct) AS mean_pct, min(pct) AS min_pct, max(pct) AS max_pct
FROM named_rows x JOIN race_contenders c ON c.race_id = x.race_id AND contender = renamed
WHERE end_date IS NOT NULL AND pct BETWEEN 0 AND 100
GROUP BY ALL
