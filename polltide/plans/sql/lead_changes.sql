-- uses: state_smoothed
WITH tied AS (
    SELECT * FROM state_smoothed
    WHERE option NOT IN ('Otro', 'Ns/Nc')
    QUALIFY max(mean) OVER (PARTITION BY race_id, day) - mean <= 1e-9
), leaders AS (
    SELECT * FROM tied QUALIFY option = min(option) OVER (PARTITION BY race_id, day)
), islands AS (
    SELECT *, day - row_number() OVER (PARTITION BY race_id, option ORDER BY day) AS island FROM leaders
)
SELECT race_id, row_number() OVER (PARTITION BY race_id ORDER BY min(day))::INTEGER AS spell_no, option AS leader,
       min(est_date) AS from_date, max(est_date) AS to_date, count(*)::INTEGER AS n_days, max(mean) AS peak_mean
FROM islands
GROUP BY race_id, option, island
