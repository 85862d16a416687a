-- Each run's completed share vectors.
-- uses: run_rows, run_polls
WITH usable AS (
    SELECT run_no, poll_no, option, pct AS published FROM run_rows WHERE pct >= 0
), sums AS (
    SELECT run_no, option, sum((published::VARCHAR::DECIMAL(24, 12) * 1000000000000)::HUGEINT) AS total,
           count(*)::HUGEINT * 100000000000 AS tenth
    FROM usable
    GROUP BY ALL
), means AS (
    SELECT run_no, option, total // tenth AS whole,
           (whole + if(2 * (total % tenth) + whole % 2 > tenth, 1, 0)) / 10 AS mean_pct
    FROM sums
), filled AS (
    SELECT run_no, run, race_id, poll_no, option, published IS NULL AS imputed,
           coalesce(nullif(coalesce(published, mean_pct), 0), 0.1) AS pct
    FROM run_polls JOIN means USING (run_no) LEFT JOIN usable USING (run_no, poll_no, option)
)
SELECT *, pct / sum(pct) OVER (PARTITION BY run_no, poll_no) AS share FROM filled
