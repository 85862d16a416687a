-- uses: draws_labelled
SELECT *, n_wins / sum(n_wins) OVER (PARTITION BY run_id, day) AS prob
FROM (
    SELECT run_id, day, option, est_date, colour, count(*) AS n_wins
    FROM (SELECT * FROM draws_labelled QUALIFY theta = max(theta) OVER (PARTITION BY run_id, day, sim))
    GROUP BY ALL
)
