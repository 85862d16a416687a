-- uses: sheet_upload_ingest
WITH offered AS (
    SELECT i.sheet, poll_id, n_resp, upload_id, uploaded_at
    FROM sheet_upload_ingest i JOIN sheet_uploads USING (upload_id)
    UNION ALL
    SELECT sheet, poll_id, n_resp, NULL, NULL FROM poll_sheet WHERE poll_id IS NOT NULL
), winning AS (
    SELECT *, count_if(upload_id IS NULL) OVER (PARTITION BY sheet, poll_id)::BIGINT AS n_rows_before,
           regexp_extract(n_resp, '^[\pZ\t-\r\x85]*([+-]?[0-9]{1,9})(\.[0-9]+)?[\pZ\t-\r\x85]*$', 1) AS digits
    FROM offered
    QUALIFY rank() OVER (PARTITION BY sheet, poll_id ORDER BY uploaded_at DESC NULLS LAST, upload_id DESC) = 1
)
SELECT sheet, poll_id, upload_id,
       CASE WHEN upload_id IS NULL THEN 'kept' WHEN n_rows_before > 0 THEN 'replaced' ELSE 'inserted' END AS action,
       count(*) AS n_rows, n_rows_before, max(nullif(digits, '')::INTEGER) AS max_n_resp
FROM winning
GROUP BY ALL
