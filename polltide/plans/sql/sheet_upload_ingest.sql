-- uses: upload_lines, upload_columns
WITH named AS (
    SELECT l.upload_id, l.line_no, l.sheet,
           map_from_entries(list((column_name, nullif(
               if(ends_with(column_name, '_date'),
                  regexp_extract(l.cells[position], '^[0-9]{4}-[0-9]{2}-[0-9]{2}$'), l.cells[position]),
               '')))) AS c
    FROM upload_lines l
    JOIN upload_lines h ON h.upload_id = l.upload_id AND h.line_no = 1 AND len(h.cells) = len(l.cells)
    JOIN upload_columns u ON u.upload_id = l.upload_id
    WHERE l.line_no > 1
    GROUP BY ALL
)
SELECT upload_id, line_no, sheet, c['poll_id'] AS poll_id, c['house'] AS house, c['n_resp'] AS n_resp,
       c['margin_error'] AS margin_error, c['survey_mode'] AS survey_mode,
       try_cast(c['pub_date'] AS DATE) AS pub_date, try_cast(c['start_date'] AS DATE) AS start_date,
       try_cast(c['end_date'] AS DATE) AS end_date, c['question'] AS question, c['matchup'] AS matchup,
       c['candidate_published'] AS candidate_published, c['candidate'] AS candidate, c['party'] AS party,
       c['pct_party'] AS pct_party, c['pct_candidate'] AS pct_candidate
FROM named
WHERE poll_id IS NOT NULL
