-- uses: upload_lines, upload_columns, sheet_upload_ingest
WITH headers AS (
    SELECT upload_id, len(cells) AS width FROM upload_lines WHERE line_no = 1 AND cells IS NOT NULL
), lines AS (
    SELECT upload_id, count(*) AS total, count_if(len(cells) IS DISTINCT FROM width) AS rejected
    FROM upload_lines JOIN headers USING (upload_id)
    WHERE line_no > 1
    GROUP BY ALL
), gaps AS (
    SELECT upload_id, string_agg(column_name, ',' ORDER BY column_name) AS absent
    FROM upload_columns
    WHERE position IS NULL
    GROUP BY ALL
)
SELECT upload_id,
       CASE WHEN width IS NULL THEN 'no_header' WHEN absent IS NOT NULL THEN 'missing_columns'
            WHEN rejected > 0 THEN 'bad_lines' ELSE 'ok' END AS status,
       coalesce(width, 0)::INTEGER AS n_columns, coalesce(absent, '') AS missing, coalesce(total, 0) AS n_lines,
       coalesce(rejected, 0)::BIGINT AS n_rejected, coalesce(accepted, 0) AS n_accepted,
       upload_id > min(upload_id) OVER (PARTITION BY sheet, body) AS resent
FROM sheet_uploads
LEFT JOIN headers USING (upload_id)
LEFT JOIN lines USING (upload_id)
LEFT JOIN gaps USING (upload_id)
LEFT JOIN (SELECT upload_id, count(*) AS accepted FROM sheet_upload_ingest GROUP BY ALL) USING (upload_id)
