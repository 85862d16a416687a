-- One row per prepared poll.
-- uses: polls_clean
SELECT DISTINCT * EXCLUDE (option, colour, pct) FROM polls_clean
