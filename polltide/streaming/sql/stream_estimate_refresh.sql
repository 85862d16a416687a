-- uses: estimate_two_horizons
SELECT race_id, option, n_polls, mean, sd FROM estimate_two_horizons WHERE run = 'today'
