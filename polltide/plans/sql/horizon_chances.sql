-- Each run's win-probability bars without their labels.
-- uses: draws_labelled, draws_win_probability, race_contenders
WITH wins AS (
    SELECT run_id, race_id, horizon, option, prob
    FROM draws_win_probability JOIN sampler_runs USING (run_id)
    WHERE est_date = horizon
), completed AS (
    SELECT run_id, option, horizon, max(prob) AS prob
    FROM (SELECT * FROM wins
          UNION ALL SELECT run_id, race_id, horizon, contender, 0 FROM wins JOIN race_contenders USING (race_id))
    WHERE option NOT IN ('Otro', 'Ns/Nc')
    GROUP BY ALL
)
SELECT run_id, option, horizon, colour, prob,
       row_number() OVER (PARTITION BY run_id ORDER BY prob DESC, option)::INTEGER AS place
FROM completed LEFT JOIN (SELECT DISTINCT run_id, option, colour FROM draws_labelled) USING (run_id, option)
