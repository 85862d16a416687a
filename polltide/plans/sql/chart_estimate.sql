-- uses: draws_summary
WITH points AS (
    SELECT run_id, est_date, option, colour, mean * 100 AS pct, q025 * 100 AS pct_low, q975 * 100 AS pct_high,
           round_even(round(pct, 8), 0)::BIGINT AS pct_round, round_even(round(pct_low, 8), 0)::BIGINT AS low_round,
           round_even(round(pct_high, 8), 0)::BIGINT AS high_round
    FROM draws_summary JOIN sampler_runs USING (run_id)
    WHERE est_date <= run_date
), labelled AS (
    SELECT *, if(est_date = max(est_date) OVER (PARTITION BY run_id), pct_round || '% ' || option, NULL) AS label
    FROM points
)
SELECT *, list_reduce(string_split(label, ' '), lambda so_far, word:
    so_far || if(length(string_split(so_far, chr(10))[-1] || ' ' || word) > 10, chr(10), ' ') || word) AS label_wrapped
FROM labelled
