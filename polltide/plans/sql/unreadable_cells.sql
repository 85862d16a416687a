WITH cells AS (
    SELECT sheet, unnest(['n_resp', 'margin_error', 'pct_party', 'pct_candidate']) AS column_name,
           unnest([n_resp, margin_error, pct_party, pct_candidate]) AS cell
    FROM poll_sheet
    WHERE poll_id IS NOT NULL
)
SELECT column_name, cell, cell = 'NE' AS sentinel, count(*) AS n_rows, count(DISTINCT sheet) AS n_sheets
FROM cells
WHERE NOT regexp_full_match(cell, '[\pZ\t-\r\x85]*[+-]?[0-9]{1,9}(\.[0-9]+)?[\pZ\t-\r\x85]*')
GROUP BY ALL
