-- Each run's forward weights; for the report date's runs, also under the other candidate concentrations.
-- uses: run_evidence
WITH RECURSIVE starts AS (
    SELECT *, unnest(if(run = 'today', [500, 1500, 5000, 15000, 50000], [5000])) AS alpha
    FROM run_evidence
    WHERE day = 1
), walk AS (
    SELECT run_no, alpha, day, option, alpha / count(*) OVER (PARTITION BY run_no, alpha) + respondents AS weight
    FROM starts
    UNION ALL
    SELECT w.run_no, alpha, e.day, w.option,
           weight * alpha / (alpha + 1 + sum(weight) OVER (PARTITION BY w.run_no, alpha)) + respondents
    FROM walk w JOIN run_evidence e ON e.run_no = w.run_no AND e.option = w.option AND e.day = w.day + 1
)
SELECT *, weight / sum(weight) OVER (PARTITION BY run_no, alpha, day) AS mean
FROM walk JOIN run_evidence USING (run_no, day, option)
