-- uses: draws_labelled
WITH centred AS (
    SELECT *, avg(theta) OVER (PARTITION BY run_id, day, option) AS centre,
           lag(theta) OVER (PARTITION BY run_id, day, option ORDER BY sim) AS earlier
    FROM draws_labelled
), chains AS (
    SELECT run_id, day, option, count(*) AS n_draws,
           if(min(theta) < max(theta), sum((theta - centre) * (earlier - centre)) / sum((theta - centre) ** 2), NULL)
               AS autocorrelation
    FROM centred
    GROUP BY ALL
)
SELECT *, n_draws * if(autocorrelation < 0, 1, (1 - autocorrelation) / (1 + autocorrelation)) AS effective_draws
FROM chains
