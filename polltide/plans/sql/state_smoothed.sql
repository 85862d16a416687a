-- uses: effective_counts, state_forward
WITH RECURSIVE walk AS (
    SELECT race_id, day, option, 0::DOUBLE AS backward FROM state_forward WHERE est_date = DATE '2024-05-20'
    UNION ALL
    SELECT race_id, day - 1, option,
           (backward + respondents) * 5000 / (5001 + sum(backward + respondents) OVER (PARTITION BY race_id))
    FROM walk JOIN effective_counts USING (race_id, day, option)
    WHERE day > 1
), combined AS (
    SELECT race_id, day, option, est_date, backward, f.weight + backward AS weight,
           sum(f.weight + backward) OVER (PARTITION BY race_id, day) AS total
    FROM state_forward f JOIN walk USING (race_id, day, option)
)
SELECT * EXCLUDE (total), weight / total AS mean, sqrt(mean * (1 - mean) / (total + 1)) AS sd FROM combined
