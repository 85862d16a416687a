-- Each numbered row with its harmonised names and its share as a decimal.
-- uses: numbered_rows, options_harmonised
SELECT x.*, renamed, option, colour, pct::VARCHAR::DECIMAL(30, 15) AS exact_pct
FROM numbered_rows x JOIN options_harmonised USING (race_id, raw_option)
