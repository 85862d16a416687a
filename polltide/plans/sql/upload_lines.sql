-- Every line of every upload, with its unquoted cells, or null if it is wrongly quoted.
WITH files AS (
    SELECT upload_id, sheet, regexp_split_to_array(regexp_replace(body, '^\x{FEFF}', ''), '\r?\n') AS lines
    FROM sheet_uploads
), numbered AS (
    SELECT upload_id, sheet, unnest(lines) AS line, generate_subscripts(lines, 1)::INTEGER AS line_no FROM files
)
SELECT upload_id, sheet, line_no,
       CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
           if(starts_with(cell, '"'), replace(cell[2:-2], '""', '"'), cell)
           FOR cell IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] END AS cells
FROM numbered
WHERE line <> ''
