-- uses: polls_clean, race_contenders
SELECT p.race_id, option, contender IS NULL AND option NOT IN ('Otro', 'Ns/Nc') AS unexpected,
       colour IS NULL AS no_colour, count(*) AS n_polls, min(end_date) AS first_seen,
       max(end_date) AS last_seen, max(pct) AS max_pct
FROM polls_clean p LEFT JOIN race_contenders c ON c.race_id = p.race_id AND c.contender = p.option
WHERE unexpected OR no_colour
GROUP BY ALL
